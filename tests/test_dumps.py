"""Test dump parsing and import jobs using synthetic lines, some deliberately malformed."""

import gzip
import re
from decimal import Decimal
from itertools import product

import pytest

from starlens.errors import ReconciliationError
from starlens.plans import imports
from starlens.schemas import source, staged
from starlens.sources.dumps import REJECTED_LINES, Delivery
from tests.awkward import RAW_FIELDS
from tests.comparison import collect_rows
from tests.tables import make_delivery, reopen_store, settings

FILES = {
    "ratings-1": ["tx1\t7.0\t10", "tx1\t7.0\t10"],
    "ratings-2": ["tx2\t7.0\t10", "tx3\tseven\t10", ""],
    "crew-1": ["tx1\tnx1\t\\N"],
    "episode-1": [],
}


def decode(field):
    control_chars = dict(zip("bfnrtv", "\b\f\n\r\t\v"))
    return (
        None
        if field == "\\N"
        else re.sub(r"\\(.?)", lambda m: control_chars.get(m[1], m[1]), field)
    )


def test_escape_sequences_are_decoded_left_to_right(spark):
    fields = [
        "".join(chars) for size in range(6) for chars in product('\\tnN"', repeat=size)
    ]
    fields.append("\\b\\f\\r\\v\r\\\U0001f3ac ")
    lines = [f"{index}\t{field}\t" for index, field in enumerate(fields)]
    rows = collect_rows(make_delivery(spark, {"crew": lines}).good_rows("crew"))
    assert set(rows) == {
        (str(index), decode(field), "") for index, field in enumerate(fields)
    }


def test_numbers_are_parsed_strictly_and_ratings_round_half_away_from_zero(spark):
    valid_cases = {
        "7.25\t+07": (Decimal("7.3"), 7),
        " -7.25 \t -2147483648 ": (Decimal("-7.3"), -(2**31)),
        f"7.24{'9' * 50}\t{'0' * 50}1": (Decimal("7.2"), 1),
        "99.94\t\\1\\2\\": (Decimal("99.9"), 12),
        "\\N\t\\N": (None, None),
    }
    invalid_ratings = ["", "99.95", "7.", ".7", "1e1", "7,5", "NaN", "9" * 60]
    invalid_votes = ["", " ", "2147483648", "1.0", "1\\n", "1\r", "٣", "\\\\1", "1 1"]
    invalid_cases = [f"{rating}\t1" for rating in invalid_ratings] + [
        f"1\t{votes}" for votes in invalid_votes
    ]
    delivery = make_delivery(
        spark,
        {"ratings": [f"tx\t{fields}" for fields in [*valid_cases, *invalid_cases]]},
    )
    assert set(collect_rows(delivery.good_rows("ratings"))) == {
        ("tx", *row) for row in valid_cases.values()
    }
    assert delivery.rejected().count() == len(invalid_cases)


def test_rejected_line_reports_first_validation_error(spark):
    expected_errors = {
        "": ("field_count", None),
        "tx1\ttx2\t1\t1\t": ("field_count", None),
        "tx1\t\\N\tx\t1": ("null_required", 2),
        "tx1\ttx2\tx\ty": ("bad_value", 3),
    }
    rejected_df = make_delivery(
        spark, {"episode": expected_errors, "unlisted": [""]}
    ).rejected()
    assert {
        row.line: (row.reason, row.field_no) for row in rejected_df.collect()
    } == expected_errors


@pytest.mark.parametrize("dataset", staged.DATASETS)
def test_lines_with_edge_case_fields_are_either_valid_or_rejected(spark, dataset):
    num_columns = len(staged.DATASETS[dataset].columns)
    lines = [
        "\t".join(
            edge_case if index == target_index else "1" for index in range(num_columns)
        )
        for target_index in range(num_columns)
        for edge_case in [*RAW_FIELDS, "999999999", "99.9", "100.0"]
    ]
    delivery = make_delivery(spark, {dataset: lines})
    valid_rows = collect_rows(delivery.good_rows(dataset, "line"), "line")
    rejected_rows = collect_rows(delivery.rejected(), "line")
    assert valid_rows and rejected_rows
    assert sorted(valid_rows + rejected_rows) == sorted((line,) for line in lines)


def test_lenient_read_drops_only_lines_with_wrong_field_count_or_null_key(spark):
    lines = ["tx1\ttx2\tx\t3", "tx1\t\\N\t1\t1", "tx1"]
    result_df = make_delivery(spark, {"episode": lines}).lenient_source_rows(
        source.EPISODE
    )
    assert collect_rows(result_df) == [("tx1", "tx2", None, 3)]


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    lines = [
        "header",
        *(f'tx{n}\t"open\r\t' if n % 7 else "" for n in range(500)),
        "header",
    ]
    (tmp_path / "title.crew.tsv").write_bytes("\n".join(lines).encode())
    (tmp_path / "name.basics.tsv.gz").write_bytes(gzip.compress(b"header\nnx1\n"))
    (tmp_path / "crews.txt").write_text("not a dump\n")
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "300"}):
        lines_df = (
            Delivery.from_folder(spark, str(tmp_path))
            .of()
            .orderBy("dataset", "line_no")
        )
        assert collect_rows(lines_df, "dataset", "line_no", "line") == [
            *(("crew", line_no, line) for line_no, line in enumerate(lines, start=1)),
            ("name_basics", 1, "header"),
            ("name_basics", 2, "nx1"),
        ]


def test_load_dump_returns_loaded_and_rejected_counts(spark, store):
    assert imports.load_dump(make_delivery(spark, FILES), "ratings", store) == (3, 2)
    assert imports.load_dump(make_delivery(spark, FILES), "akas", store) == (0, 0)


def test_import_dumps_is_idempotent(spark, store):
    imports.import_dumps(make_delivery(spark, FILES), store)
    summary_df = imports.import_dumps(make_delivery(spark, FILES), store)
    assert ("ratings", 2, 5, 3, 2, 0) in collect_rows(summary_df)
    assert store.read(staged.RATINGS).count() == 3
    assert set(collect_rows(store.read(REJECTED_LINES), "file_name", "line_no")) == {
        ("ratings-2.tsv", 3),
        ("ratings-2.tsv", 4),
    }


def test_import_commits_nothing_when_reconciliation_fails(spark, store, monkeypatch):
    monkeypatch.setattr(Delivery, "rejected", lambda self: REJECTED_LINES.empty(spark))
    with pytest.raises(ReconciliationError, match="ratings"):
        imports.import_dumps(make_delivery(spark, FILES), store)
    assert not reopen_store(store).has(staged.CREW)
