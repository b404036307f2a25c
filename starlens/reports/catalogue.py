"""Data access for reports: a common interface over a persisted star schema or its source tables."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starlens.operators.joins import (
    collect_values_if_small,
    fits_broadcast,
    lookup,
    materialize_for_join,
    prefilter_by_keys,
)
from starlens.plans.dimensions import original_languages, with_genre_columns
from starlens.schemas import source, star
from starlens.sources.store import TableStore, TableView
from starlens.sources.tables import SourceTables

# Shared report defaults. MIN_VOTES is exclusive: a title must exceed it to qualify.
MIN_VOTES = 5000
MIN_TITLES = 5
TOP = 15

Join = Callable[[DataFrame], DataFrame]


def open_catalogue(spark: SparkSession, location: str) -> Catalogue:
    """Open the warehouse at `location`, falling back to its source or staged tables."""
    store = TableStore(spark, location)
    if store.has(star.DIM_TITLE):
        return WarehouseCatalogue(store)
    return SourceCatalogue(SourceTables.of(store))


class Catalogue(ABC):
    """Titles, people and their relationships, with `title_key` and `person_key` as join keys."""

    @property
    @abstractmethod
    def titles(self) -> DataFrame:
        """Columns: title_key, tconst, title_type, primary_title, is_adult, start/end year, genre_1 to 3."""

    @property
    @abstractmethod
    def ratings(self) -> DataFrame:
        """Columns: title_key, average_rating, num_votes."""

    @property
    @abstractmethod
    def episodes(self) -> DataFrame:
        """Columns: title_key, parent_tconst, season_number."""

    @property
    @abstractmethod
    def languages(self) -> DataFrame:
        """Columns: title_key, title_language."""

    @property
    @abstractmethod
    def people(self) -> DataFrame:
        """Columns: person_key, nconst, primary_name."""

    @property
    @abstractmethod
    def credits(self) -> DataFrame:
        """Columns: title_key, person_key, ordering. May contain duplicates and orphaned keys."""

    @abstractmethod
    def _categorised(
        self, categories: tuple[str, ...], predicate: Column, join: Join
    ) -> DataFrame:
        """Return credits with `category`, filtered and then passed through `join`."""

    def credits_in(self, titles: DataFrame) -> DataFrame:
        """Return the credits for the given titles, including the title columns."""
        return lookup(self.credits, titles, "title_key")

    def categorised_credits_in(self, titles: DataFrame, *categories: str) -> DataFrame:
        """Like `credits_in`, but include `category` and filter to `categories` if any are given."""
        return self._categorised(
            categories, F.lit(True), _make_lookup_join(titles, "title_key")
        )

    def categorised_credits_of(self, people: DataFrame, *categories: str) -> DataFrame:
        """Return the credits for the `person_key` values in `people`, including `category`.

        A small key set is pushed down as an IN filter, so the scan can skip unrelated credits.
        """
        if (keys := collect_values_if_small(people, "person_key")) is None:
            return self._categorised(
                categories, F.lit(True), _make_lookup_join(people, "person_key")
            )
        return self._categorised(
            categories, F.col("person_key").isin(keys), lambda df: df
        )

    def with_people(self, credits: DataFrame, *columns: str) -> DataFrame:
        """Inner join credits to `people`, adding the given columns."""
        people = self.people.select("person_key", *columns)
        return lookup(credits, people, "person_key", probe=self.credits)

    def rated_titles(self, min_votes: int | None = None) -> DataFrame:
        """Return titles with a start year and a ratings row, and over `min_votes` votes if given."""
        rated = self.ratings.join(
            self.titles.filter("start_year IS NOT NULL"), "title_key"
        )
        return (
            rated if min_votes is None else rated.filter(F.col("num_votes") > min_votes)
        )

    def rated_movies(self, min_votes: int | None = None) -> DataFrame:
        """Return the `rated_titles` of type 'movie'."""
        return self.rated_titles(min_votes).filter("title_type = 'movie'")

    def with_ratings(self, df: DataFrame, *columns: str) -> DataFrame:
        """Inner join drill-down rows to rated titles, adding the measures and given title columns.

        If `df` is small at runtime, titles and ratings are scanned but not shuffled.
        """
        df = materialize_for_join(df)
        dated_titles = self.titles.filter("start_year IS NOT NULL").select(
            "title_key", *columns
        )
        ratings, titles = (
            prefilter_by_keys(t, df, ["title_key"])
            for t in (self.ratings, dated_titles)
        )
        return lookup(df, ratings.join(titles, "title_key"), "title_key")


class WarehouseCatalogue(Catalogue):
    """Catalogue backed by a persisted star schema."""

    def __init__(self, tables: TableView):
        self._tables = tables

    @cached_property
    def titles(self) -> DataFrame:
        titles = self._dim_title.drop(
            "parent_tconst", "season_number", "title_language"
        )
        return titles.withColumnRenamed("tconstid", "tconst")

    @cached_property
    def ratings(self) -> DataFrame:
        return self._tables.read(star.FACT_RATINGS).drop("date_key")

    @cached_property
    def episodes(self) -> DataFrame:
        episodes = self._dim_title.filter("parent_tconst IS NOT NULL")
        return episodes.select("title_key", "parent_tconst", "season_number")

    @cached_property
    def languages(self) -> DataFrame:
        return self._dim_title.select("title_key", "title_language")

    @cached_property
    def people(self) -> DataFrame:
        people = self._tables.read(star.DIM_PERSON)
        return people.selectExpr("person_key", "nconstid AS nconst", "primary_name")

    @cached_property
    def credits(self) -> DataFrame:
        return self._fact_credits.drop("role_key")

    def _categorised(
        self, categories: tuple[str, ...], predicate: Column, join: Join
    ) -> DataFrame:
        roles = _filter_by_category(
            self._tables.read(star.DIM_ROLE).select("role_key", "category"), categories
        )
        credits = self._fact_credits.filter(predicate)
        # Most categories have few roles, so a broadcast join can filter credits before any shuffle.
        if categories and fits_broadcast(roles := materialize_for_join(roles)):
            return join(lookup(credits, roles, "role_key").drop("role_key"))
        return lookup(join(credits), roles, "role_key", probe=credits).drop("role_key")

    @cached_property
    def _dim_title(self) -> DataFrame:
        return self._tables.read(star.DIM_TITLE)

    @cached_property
    def _fact_credits(self) -> DataFrame:
        fact = self._tables.read(star.FACT_CREDITS)
        return fact.withColumnRenamed("principal_ordering", "ordering")


class SourceCatalogue(Catalogue):
    """Catalogue backed by source tables. Uses natural keys, so reports need no warehouse build."""

    def __init__(self, sources: SourceTables):
        self._sources = sources

    @cached_property
    def titles(self) -> DataFrame:
        titles = with_genre_columns(self._sources[source.TITLE_BASICS])
        return titles.selectExpr("tconst AS title_key", "*")

    @cached_property
    def ratings(self) -> DataFrame:
        return self._sources[source.RATINGS].withColumnRenamed("tconst", "title_key")

    @cached_property
    def episodes(self) -> DataFrame:
        episodes = self._sources[source.EPISODE]
        return episodes.selectExpr(
            "tconst AS title_key", "parent_tconst", "season_number"
        )

    @cached_property
    def languages(self) -> DataFrame:
        languages = original_languages(self._sources[source.AKAS])
        return languages.withColumnRenamed("tconst", "title_key")

    @cached_property
    def people(self) -> DataFrame:
        people = self._sources[source.NAME_BASICS]
        return people.selectExpr("nconst AS person_key", "nconst", "primary_name")

    @cached_property
    def credits(self) -> DataFrame:
        return self._principals.drop("category")

    def _categorised(
        self, categories: tuple[str, ...], predicate: Column, join: Join
    ) -> DataFrame:
        return join(_filter_by_category(self._principals, categories).filter(predicate))

    @cached_property
    def _principals(self) -> DataFrame:
        return (
            self._sources[source.TITLE_PRINCIPALS]
            .filter("nconst IS NOT NULL")
            .selectExpr(
                "tconst AS title_key", "nconst AS person_key", "ordering", "category"
            )
        )


def _make_lookup_join(lookup_df: DataFrame, join_key: str) -> Join:
    return lambda credits: lookup(credits, lookup_df, join_key, sized=True)


def _filter_by_category(df: DataFrame, categories: tuple[str, ...]) -> DataFrame:
    return df.filter(F.col("category").isin(*categories)) if categories else df
