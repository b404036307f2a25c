"""Test data quality checks on rows with known defects. The dump lines are synthetic."""

from starlens.quality import columns, deliveries, keys, plausibility, references
from starlens.schemas import staged
from tests.comparison import collect_rows
from tests.tables import make_delivery, make_df, make_source_tables, title


def test_duplicate_detection_compares_parsed_keys_and_rows(spark):
    credits = ["tx1\t07\ta\tb\tc\td", "tx1\t 7\ta\tb\tc\t\\d"]
    crew = ["tx1\t\t\\N", "tx1\t\\N\t", "tx2\t\t"]
    delivery = make_delivery(spark, {"title_principals": credits, "crew": crew})
    assert set(collect_rows(deliveries.find_duplicate_delivery_keys(delivery))) == {
        ("title_principals", "tx1", 7, 2, 1),
        ("crew", "tx1", None, 2, 2),
    }


def test_preview_assigns_one_outcome_per_delivered_key(spark):
    existing = make_source_tables(
        spark, ratings=[(key, 5.0, 1) for key in ("same", "changed", "both", "x")]
    )
    lines = [
        "same\t5\t1",
        "same\t5.0\t1",
        "changed\t5.0\t\\N",
        "both\t5.0\t1",
        "both\t6.0\t1",
    ]
    delivery = make_delivery(
        spark, {"ratings": [*lines, "new\t1\t1", "newer\t1\t1", "bad"]}
    )
    assert collect_rows(deliveries.preview(delivery, existing)) == [
        ("ratings", 2, 1, 1, 1)
    ]


def test_null_check_fails_only_for_required_columns(spark):
    df = make_df(spark, staged.CREW, [(None, "", None), ("tx1", "\\N", None)])
    counts = collect_rows(
        columns.count_nulls(df, staged.CREW), "column_name", "null_count", "passed"
    )
    assert counts == [
        ("tconst", 1, False),
        ("directors", 0, True),
        ("writers", 2, True),
    ]


def test_length_check_counts_code_points_and_deduplicates_roles(spark):
    jobs = ["\U0001f3ac" * 300, "j" * 302, "j" * 302]
    credits = [
        ("tx1", ordering, "nx1", "writer", job) for ordering, job in enumerate(jobs)
    ]
    violations = collect_rows(
        columns.count_length_violations(
            make_source_tables(spark, title_principals=credits)
        )
    )
    assert {("job", 300, 1, 302), ("character_name", 500, 0, 0)} <= set(violations)


def test_role_fingerprints_collide_when_concatenated_fields_match(spark):
    roles = [("a|b", "c"), ("a", "b|c"), ("a", "b")]
    credits = [("tx1", ordering, "nx1", *role) for ordering, role in enumerate(roles)]
    fingerprints_df = keys.role_fingerprints(
        make_source_tables(spark, title_principals=credits)
    )
    assert sorted(
        n for n, _ in set(collect_rows(fingerprints_df, "roles_alike", "fingerprint"))
    ) == [1, 2]


def test_every_missing_list_item_is_reported_with_its_position(spark):
    sources = make_source_tables(
        spark, name_basics=[("nx1",)], crew=[("tx1", "nx9,nx1,,nx9", "")]
    )
    actual = collect_rows(
        references.find_missing_list_items(sources), "item_no", "missing_id"
    )
    assert sorted(actual) == [(1, "nx9"), (3, ""), (4, "nx9")]


def test_plausibility_rules_skip_rows_with_null_inputs(spark):
    titles = [
        title("b", 2000, endyear=1999),
        title("a", 2001, endyear=2001),
        title("c", None),
    ]
    sources = make_source_tables(
        spark, title_basics=titles, episode=[("b", "a"), ("c", "a")]
    )
    rule_stats = {
        rule: stats
        for rule, *stats in collect_rows(plausibility.find_implausible_values(sources))
    }
    assert rule_stats["ends_before_start"] == [2, 1, "b"]
    assert rule_stats["starts_before_parent"] == [1, 1, "b"]
    assert rule_stats["rating_off_scale"] == [0, 0, None]


def test_detects_gaps_and_duplicates_in_episode_numbers(spark):
    positions = [(1, 1), (1, 2), (2, 1), (2, 4), (2, 4), (2, None), (None, 9)]
    episodes = [
        (f"tx{index}", "series", *position) for index, position in enumerate(positions)
    ]
    misnumbered_df = plausibility.find_misnumbered_seasons(
        make_source_tables(spark, episode=episodes)
    )
    assert collect_rows(misnumbered_df) == [("series", 2, 4, 2, 1)]
