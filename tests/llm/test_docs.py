import re
from pathlib import Path

GUIDE_PATH = Path(__file__).parents[2] / "docs" / "corpus.md"


def test_guide_example_runs(spark, small_dir, tokenizer_dir, tmp_path):
    (example,) = re.findall(
        r"```python\n(.*?)```", GUIDE_PATH.read_text(encoding="utf-8"), re.DOTALL
    )
    tokenizer_path = f"{tokenizer_dir}/byte_bpe_50k.json"
    exec(
        example,
        {
            "spark": spark,
            "DATA": small_dir,
            "OUT": str(tmp_path),
            "TOKENIZER": tokenizer_path,
        },
    )
