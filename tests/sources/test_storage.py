from pathlib import Path
from types import SimpleNamespace

import pytest

from tillwise.operators.extracts import check_headers
from tillwise.sources.storage import (
    SHARED_FOLDER_OPTION,
    materialise,
    move_files,
    new_workspace_path,
    get_shared_folder,
)
from tillwise.sources.tables import read_table


def make_stub_session(master):
    """Build a minimal session stub for `get_shared_folder`, with no shared folder configured."""
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf={})


def test_workspaces_and_checkpoints_use_configured_shared_folder(spark):
    shared_folder = Path(spark.conf.get(SHARED_FOLDER_OPTION))
    assert Path(new_workspace_path(spark, "job")).parent == shared_folder
    existing_checkpoints = set(shared_folder.glob("*/rdd-*"))
    df = materialise(spark.range(5))
    assert set(shared_folder.glob("*/rdd-*")) - existing_checkpoints
    assert df.count() == 5


def test_checkpoint_can_be_joined_to_its_source_with_aqe_disabled(spark, small_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    lines_df = read_table(session, small_dir, "extract_lines")
    assert (
        lines_df.join(materialise(check_headers(lines_df)), "file_id").count()
        == lines_df.count()
    )


def test_shared_folder_is_required_outside_local_mode():
    assert Path(get_shared_folder(make_stub_session("local[2]"))).is_dir()
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_OPTION):
        get_shared_folder(make_stub_session("yarn"))


def test_move_files_does_not_overwrite(spark, tmp_path):
    for name in ("first", "second"):
        (tmp_path / name).write_text(name)
    move_files(spark, f"{tmp_path}/inbox", {"a.csv": f"{tmp_path}/first"})
    with pytest.raises(OSError, match="a.csv"):
        move_files(spark, f"{tmp_path}/inbox", {"a.csv": f"{tmp_path}/second"})
    assert (tmp_path / "inbox" / "a.csv").read_text() == "first"
