"""End-to-end tests for the command-line interface."""

import numpy as np
import pyarrow.parquet as pq

from feltwork import schemas
from feltwork.cli import main
from feltwork.streaming.logs import FOLLOWED_LOG
from tests.builders import SIMPLE_HAND, make_arrow_table, make_frame


def test_pipeline_from_log_files_to_statistics(spark, raw, out, capsys):
    (raw / "a.txt").write_text(SIMPLE_HAND)
    play_args = "--hero birch --player elm --stage flop --seat BTN --play bet --situation heads-up --dry-run"
    steps = {
        (
            "logs-to-profiles",
            str(raw),
            out,
            "--export-dir",
            f"{out}/at once",
        ): "|action_log|17|17|",
        ("refresh", str(raw), out): "uptodate",
        ("profiles", out): "|by_stage|12|15|",
        ("superseded", out): "/by_stage/00000001-full-",
        ("preview", out): "|ash|SB|preflop|1|1|",
        ("query", "showdown_stats", out): "|birch|1|1|1|0|",
        ("advise-play", out, *play_args.split()): "elm:1hands,1raises,0wins",
        ("review", str(raw), out, "--dry-run"): "|elm|BTN|",
        ("follow", str(raw), f"{out}/live", "--closed"): "",
        ("export", out, f"{out}/plain"): "|by_stage|player|1|12|0|4|NULL|",
    }
    for arguments, expected in steps.items():
        assert main(arguments) == 0
        assert expected in capsys.readouterr().out.replace(" ", "")
    for export_dir in ("plain", "at once"):
        assert (
            spark.read.parquet(f"{out}/{export_dir}/historia.parquet").schema
            == schemas.ACTION_LOG
        )
    assert FOLLOWED_LOG.read(spark, f"{out}/live").count() == 17


def test_rotated_log_is_tailed_and_listed_in_quarantine(spark, raw, out, capsys):
    for text in ("A note.", SIMPLE_HAND):
        (raw / "a.txt").write_text(text)
        assert main(["follow", str(raw), out, "--closed", "--rotating"]) == 0
    assert main(["set-aside", out, "--stream", FOLLOWED_LOG.name]) == 0
    assert (
        "|rotated|" in capsys.readouterr().out
        and FOLLOWED_LOG.read(spark, out).count() == 17
    )


def test_live_tracking_and_coaching(spark, raw, out, capsys):
    image = np.zeros((12, 20, 3), np.uint8)
    image[3:7, 4:9, 1] = 200
    steps = {
        ("track-live",): "|1|0|true|0|2|1|10|10|",
        ("coach-live", "--hero", "ash", "--dry-run"): "|1|1|4|3|9|7|",
    }
    for frame_no, (command, expected) in enumerate(steps.items()):
        pq.write_table(
            make_arrow_table([make_frame(1, frame_no, image)], schemas.SCREEN_FRAMES),
            raw / f"{frame_no}.parquet",
        )
        assert main([*command, str(raw), out]) == 0
        assert expected in capsys.readouterr().out.replace(" ", "")


def test_advise_dry_run(spark, raw, out, capsys):
    (raw / "12:00.png").write_bytes(b"table")
    assert main(["advise", str(raw), out, "--hero", "ash", "--dry-run"]) == 0
    assert "12:00.png" in capsys.readouterr().out


def test_missing_table_exits_with_clear_error(spark, out, capsys):
    assert main(["profiles", out]) == 1
    assert "no complete table" in capsys.readouterr().err
