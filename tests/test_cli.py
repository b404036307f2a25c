"""End-to-end CLI tests, from a directory of synthetic dump files to published reports."""

from datetime import datetime

import pytest

from starlens.cli import main
from starlens.commands import COMMANDS
from starlens.schemas import staged
from starlens.sources.store import TableStore
from starlens.streaming import ratings
from tests.comparison import collect_rows
from tests.tables import write_parquet_file

FIRST_DELIVERY = {
    "title.basics.tsv": [
        "tx1\tmovie\tFirst\tFirst\t0\t2019\t\\N\t90\tDrama",
        "broken line",
    ],
    "name.basics.tsv": ["nx1\tAda Example\t1970\t\\N\tdirector\ttx1"],
    "title.ratings.tsv": ["tx1\t7.5\t6000"],
    "title.principals.tsv": [
        "tx1\t1\tnx1\tdirector\t\\N\t\\N",
        "tx1\t2\tnx2\tactor\t\\N\t\\N",
    ],
}
LATER_DELIVERY = {"name.basics.tsv": ["nx2\tLate Example\t\\N\t\\N\t\\N\t\\N"]}


def write_dumps(dump_dir, files):
    dump_dir.mkdir()
    for name, lines in files.items():
        (dump_dir / name).write_text(
            "".join(f"{line}\n" for line in ["header", *lines])
        )
    return dump_dir


@pytest.fixture
def starlens(spark, capsys):
    def run_cli(*args):
        main([str(arg) for arg in args])
        return capsys.readouterr().out.replace(" ", "")

    return run_cli


def test_directory_without_dumps_does_not_truncate_staged_tables(
    spark, starlens, tmp_path
):
    invalid_dir = write_dumps(tmp_path / "wrong", {"notes.txt": []})
    with pytest.raises(SystemExit, match="holds no dump files"):
        starlens("import-dumps", invalid_dir, tmp_path / "staged")
    assert not TableStore(spark, str(tmp_path / "staged")).has(staged.AKAS)


def test_misnamed_dump_is_logged_and_does_not_truncate_table(
    starlens, tmp_path, caplog
):
    starlens(
        "import-dumps",
        write_dumps(tmp_path / "first", FIRST_DELIVERY),
        tmp_path / "staged",
    )
    misnamed_files = {
        name.replace("title.pr", "pr"): lines for name, lines in FIRST_DELIVERY.items()
    }
    with pytest.raises(SystemExit, match="leave title_principals empty"):
        starlens(
            "import-dumps",
            write_dumps(tmp_path / "later", misnamed_files),
            tmp_path / "staged",
        )
    assert "named after no dataset: principals.tsv" in caplog.text


def test_incremental_import_is_rejected_after_full_import(spark, starlens, tmp_path):
    dump_dir = write_dumps(tmp_path / "dumps", FIRST_DELIVERY)
    starlens("import-dumps", dump_dir, tmp_path / "staged")
    with pytest.raises(SystemExit, match="file by file"):
        starlens("import-files", dump_dir, tmp_path / "staged")
    assert TableStore(spark, str(tmp_path / "staged")).row_count(staged.RATINGS) == 1


def test_three_rating_streams_share_one_store(spark, starlens, awkward_dir, tmp_path):
    now = datetime(2026, 3, 1)
    write_parquet_file(
        tmp_path / "in" / "0.parquet",
        staged.RATING_UPDATES,
        [(1, "tx1", 5.0, 9, now, now)],
    )
    starlens("stream-ratings", tmp_path / "in", awkward_dir, tmp_path / "live")
    store = TableStore(spark, str(tmp_path / "live"))
    assert collect_rows(ratings.latest_ratings(store), "tconst", "num_votes") == [
        ("tx1", 9)
    ]
    assert collect_rows(ratings.daily_updates(store), "dump_day", "updates") == [
        (now.date(), 1)
    ]
    assert ratings.television_vs_film(store).count() == 2


@pytest.mark.parametrize("command", COMMANDS)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        main([command.__name__.replace("_", "-"), "--help"])
    assert command.__doc__.split()[0] in capsys.readouterr().out
