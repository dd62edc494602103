from datetime import datetime
from pathlib import Path

import pytest

from tillwise.settings import Settings, as_json, load_settings


def load(tmp_path, text):
    (tmp_path / "settings.toml").write_text(text)
    return load_settings(str(tmp_path / "settings.toml"))


def test_file_overrides_only_specified_settings(tmp_path):
    settings = load(
        tmp_path,
        "cleaning.max_price_outlier = 90\ncalendar.training_cutoff = 2010-10-01",
    )
    assert settings.cleaning.max_price_outlier == 90.0
    assert settings.calendar.training_cutoff == datetime(2010, 10, 1)
    assert settings.models == Settings().models
    assert as_json(settings) != as_json(Settings())


def test_example_file_matches_defaults():
    assert (
        load_settings(str(Path(__file__).parent.parent / "settings.example.toml"))
        == Settings()
    )


@pytest.mark.parametrize(
    ("text", "message"),
    [
        ("cleaning.dedupe = true", "unknown settings: dedupe"),
        ("cleaning.deduplicate = 'no'", "expected a value like True"),
        ("segments.low_value_clv_percentile = nan", "from 0 to 1"),
        ("models.horizon_days = [30]", "must both include 90"),
        ("models.decision_days = 45", "one of horizon_days"),
        ("calendar.training_cutoff = 2012-01-01", "must be ordered"),
    ],
)
def test_rejects_invalid_settings(tmp_path, text, message):
    with pytest.raises(ValueError, match=message):
        load(tmp_path, text)
