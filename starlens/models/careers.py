"""Career segmentation: cluster people by their roles, genres, active years and ratings."""

import json
from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlens.functions.ratings import mean_rating
from starlens.operators.joins import HotKeys, repartition_by_size, shuffle_partitions
from starlens.operators.ranking import top_per_group
from starlens.reports.catalogue import Catalogue
from starlens.sources.scratch import checkpoint, materialize

NUM_SEGMENTS = 8

# Each task sorts the careers aggregated from at most roughly this many (person, title) rows.
WORKS_PER_TASK = 8_000_000

# Credit categories in each role group. All remaining categories form one additional group.
ROLE_GROUPS = {
    "acting": ("actor", "actress"),
    "appearing": ("self", "archive_footage", "archive_sound"),
    "directing": ("director",),
    "writing": ("writer",),
    "producing": ("producer", "casting_director"),
    "picture": ("cinematographer", "editor", "production_designer"),
    "music": ("composer",),
}

# Genres are encoded by random projection, with one sign per bit of the genre's hash. The vectors are
# nearly orthogonal, so any number of genres remain distinguishable in this many dimensions.
GENRE_DIMENSIONS = 64

# Integer weight per title, chosen to divide evenly among its one to three genres.
_WEIGHT_UNITS_PER_TITLE = 6

# Scales the numeric features' z-scores so that together they weigh about as much as a role or genre mix.
NUMERIC_FEATURE_WEIGHT = 0.2

# Maps each numeric feature expression to the labels for segments well below and above average.
_NUMERIC_FEATURES = {
    "ln(titles)": ("occasional", "prolific"),
    "first_year": ("early", "recent"),
    "bigint(last_year) - first_year": ("brief", "long"),
    "mean_rating": ("poorly rated", "well rated"),
}

# Minimum share (roles, genres) or absolute z-score (numeric features) to appear in a segment label.
_LABEL_THRESHOLD = 0.5


def career_segments(
    catalogue: Catalogue, segments: int = NUM_SEGMENTS, seed: int = 0
) -> DataFrame:
    """Assign every credited person to one of at most `segments` career segments using k-means.

    The features are a person's share of work in each role group and genre, plus numeric features
    from `titles`, `first_year`, `last_year` and `mean_rating`. Missing values are mean-imputed.
    Segments are numbered from 1 in descending order of size. `segment_label` lists a segment's
    distinguishing features, and `distance` is the person's Euclidean distance from its centroid.
    """
    person_titles, row_count = materialize(_aggregate_person_titles(catalogue))
    genre_weights = materialize(_compute_genre_weights(person_titles)).rows
    num_partitions = max(shuffle_partitions(person_titles), row_count // WORKS_PER_TASK)
    careers = checkpoint(
        _aggregate_careers(
            person_titles, genre_weights, catalogue.people, num_partitions
        )
    )
    features_df = careers.withColumn("point", _build_feature_vector(careers))
    if not careers.isEmpty():
        features_df = features_df.withColumn(
            "features", array_to_vector(F.col("point"))
        )
        model = KMeans(k=segments, seed=seed, tol=0.01).fit(features_df)
        clustered_df = model.transform(features_df)
        sizes = model.summary.clusterSizes
        segment_info = _describe_segments(
            model.clusterCenters(),
            sizes,
            _find_dominant_genres(clustered_df, sizes, genre_weights),
        )
    else:
        clustered_df = features_df.withColumn("prediction", F.lit(0))
        segment_info = []

    schema = "array<struct<segment int, label string, centre array<double>>>"
    assigned_segment = F.get(
        F.from_json(F.lit(json.dumps(segment_info)), schema), "prediction"
    )
    squared_diffs = "zip_with(point, own.centre, (x, y) -> (x - y) * (x - y))"
    return clustered_df.withColumn("own", assigned_segment).selectExpr(
        "nconst",
        "primary_name",
        "own.segment",
        "own.label AS segment_label",
        "titles",
        "first_year",
        "last_year",
        "mean_rating",
        f"round(sqrt(aggregate({squared_diffs}, 0D, (total, x) -> total + x)), 4) AS distance",
    )


def _aggregate_person_titles(catalogue: Catalogue) -> DataFrame:
    """Return one row per person and title. `crafts` is a role group bitmask, with bit 0 for "other"."""
    genres = (
        "array_distinct(filter(array(genre_1, genre_2, genre_3), genre -> genre != ''))"
    )
    titles = catalogue.titles.join(catalogue.ratings, "title_key", "left").selectExpr(
        "title_key", "start_year", "average_rating", f"{genres} AS genres"
    )
    role_bits = enumerate(ROLE_GROUPS.values(), start=1)
    cases = " ".join(
        f"WHEN '{name}' THEN {bit}" for bit, names in role_bits for name in names
    )
    person_titles = (
        catalogue.categorised_credits_in(titles)
        .groupBy("person_key", *titles.columns)
        .agg(
            F.expr(f"bit_or(shiftleft(1, CASE category {cases} ELSE 0 END)) AS crafts")
        )
        .drop("title_key")
    )
    # Partition by person so each aggregation task holds state for only a subset of people.
    hot_keys = HotKeys.of(catalogue.credits, ["person_key"])
    [partitioned_df] = repartition_by_size(
        hot_keys.join_columns, hot_keys.spread(person_titles)
    )
    return partitioned_df.select(*person_titles.columns)


def _compute_genre_weights(person_titles: DataFrame) -> DataFrame:
    """Sum the title weight units (`parts`) for each person and `genre`."""
    return (
        person_titles.selectExpr("person_key", "genres", "explode(genres) AS genre")
        .groupBy("person_key", "genre")
        .agg(F.expr(f"sum({_WEIGHT_UNITS_PER_TITLE} DIV size(genres)) AS parts"))
    )


def _aggregate_careers(
    person_titles: DataFrame,
    genre_weights: DataFrame,
    people: DataFrame,
    num_partitions: int,
) -> DataFrame:
    """Return one row per person. `mix` holds the role shares, then the projected genre shares."""
    # If a person has several role groups on one title, the title is split evenly among them.
    role_shares = (
        f"avg(bit_get(crafts, {bit}) / bit_count(crafts))"
        for bit in range(len(ROLE_GROUPS) + 1)
    )
    # Shuffle each person's genres as a short list, and project to a vector only after the last shuffle.
    genre_list = F.expr(
        "collect_list(struct(xxhash64(genre) AS code, parts)) AS genres"
    )
    signed_sum = "aggregate(genres, 0L, (total, x) -> total + x.parts * (2 * bit_get(x.code, n) - 1))"
    component = f"coalesce({signed_sum}, 0L) / titles / {_WEIGHT_UNITS_PER_TITLE} / sqrt({GENRE_DIMENSIONS})"
    genre_vector = f"transform(sequence(0, {GENRE_DIMENSIONS - 1}), n -> {component})"
    return (
        person_titles.groupBy("person_key")
        .agg(
            F.expr(f"array({', '.join(role_shares)}) AS mix"),
            F.expr("count(*) AS titles"),
            F.expr("min(start_year) AS first_year"),
            F.expr("max(start_year) AS last_year"),
            mean_rating().alias("mean_rating"),
        )
        .join(genre_weights.groupBy("person_key").agg(genre_list), "person_key", "left")
        .join(people, "person_key")
        # Initial centroids are sampled by row position, so a fixed order makes them reproducible.
        .repartition(num_partitions, "nconst")
        .sortWithinPartitions("nconst")
        .withColumn("mix", F.expr(f"concat(mix, {genre_vector})"))
        .drop("genres")
    )


def _find_dominant_genres(
    clustered_df: DataFrame, sizes: Sequence[int], genre_weights: DataFrame
) -> dict[int, str]:
    """Map each cluster to its top genre, if that genre's mean share reaches `_LABEL_THRESHOLD`."""
    genre_shares = (
        genre_weights.join(
            clustered_df.select("person_key", "prediction", "titles"), "person_key"
        )
        .groupBy("prediction", "genre")
        .agg(
            F.expr(
                f"round(sum(parts / titles) / {_WEIGHT_UNITS_PER_TITLE}, 6) AS people"
            )
        )
    )
    top_genres = top_per_group(
        genre_shares, ["prediction"], [F.desc("people"), F.asc("genre")], 1
    )
    return {
        cluster: genre
        for cluster, genre, total_share, _ in top_genres.collect()
        if total_share >= _LABEL_THRESHOLD * sizes[cluster]
    }


def _build_feature_vector(careers: DataFrame) -> Column:
    """Concatenate `mix` with the weighted z-score of each numeric feature."""
    stat_exprs = (
        f"array(avg({feature}), round(stddev_pop({feature}), 9))"
        for feature in _NUMERIC_FEATURES
    )
    [stats] = careers.selectExpr(*stat_exprs).collect()
    z_scores = (
        (
            f"coalesce(({feature} - {mean}D) * {NUMERIC_FEATURE_WEIGHT / stddev}D, 0D)"
            if stddev
            else "0D"
        )
        for feature, (mean, stddev) in zip(_NUMERIC_FEATURES, stats)
    )
    return F.expr(f"concat(mix, array({', '.join(z_scores)}))")


def _describe_segments(
    centroids: Sequence[np.ndarray], sizes: Sequence[int], genres: Mapping[int, str]
) -> list[dict]:
    clusters_by_size = sorted(range(len(centroids)), key=lambda index: -sizes[index])
    return [
        {
            "segment": clusters_by_size.index(i) + 1,
            "label": _build_segment_label(centroid, genres.get(i)),
            "centre": centroid.tolist(),
        }
        for i, centroid in enumerate(centroids)
    ]


def _build_segment_label(centroid: np.ndarray, genre: str | None) -> str:
    """Build a segment label such as "acting, Drama, prolific, early"."""
    top_index = int(centroid[: len(ROLE_GROUPS) + 1].argmax())
    role = (
        list(ROLE_GROUPS)[top_index - 1]
        if top_index and centroid[top_index] >= _LABEL_THRESHOLD
        else None
    )
    label_parts = [role or "mixed crafts", genre or "mixed genres"]
    for z_score, (low_label, high_label) in zip(
        centroid[-len(_NUMERIC_FEATURES) :] / NUMERIC_FEATURE_WEIGHT,
        _NUMERIC_FEATURES.values(),
    ):
        if abs(z_score) >= _LABEL_THRESHOLD:
            label_parts.append(high_label if z_score > 0 else low_label)
    return ", ".join(label_parts)
