"""A book wraps one portfolio and its derived DataFrames, each built lazily on first access.

``RawBook`` cleans the raw inputs on the fly for ad hoc analysis. ``StoredBook`` reads from a loaded
warehouse. Either can be the source for any analysis.
"""

from __future__ import annotations

from datetime import date, datetime, time
from functools import cached_property, partial
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from duebook import tables
from duebook.defaults import EXPORT_DATE
from duebook.ledger.companies import (
    COMPANY_VALUE_COLUMNS,
    accepted_companies,
    validate_companies,
    with_sector,
)
from duebook.ledger.receivables import (
    accepted_receivables,
    validate_receivables,
    with_payer,
)
from duebook.ledger.updates import split_receivables, stored_receivables
from duebook.macro.indicators import get_current_indicators
from duebook.macro.lookups import build_indicator_timeline
from duebook.news.collect import NewsFilterConfig, build_all_news
from duebook.news.windows import sentiment_calendar
from duebook.news.word_lists import WordLists
from duebook.operators.joins import (
    fits_broadcast,
    shuffle_hash_if_large,
    detect_hot_keys,
)
from duebook.operators.lineage import checkpoint, scratch_path, materialize_to_parquet
from duebook.operators.parallel import run_in_parallel
from duebook.risk.features import with_features
from duebook.risk.jobs import latest_scores
from duebook.risk.node_forest import NodeForest
from duebook.risk.scoring import SCORE_COLUMNS, with_scores
from duebook.segments.model import SegmentModel
from duebook.segments.profiles import profile_payers
from duebook.sources.buckets import BucketSpec
from duebook.sources.raw import RawInputs
from duebook.sources.warehouse import TableSpec, Warehouse

_SMALL_PARTS = ("timeline", "calendar")


def start_of_day(day: date) -> datetime:
    """Return midnight on ``day``, used as a run's processing timestamp so that reruns are deterministic."""
    return datetime.combine(day, time())


class Book:
    """Base class with the derived DataFrames shared by ``RawBook`` and ``StoredBook``."""

    companies: DataFrame
    receivables: DataFrame
    indicators: DataFrame
    news: DataFrame
    # Receivables enriched with the payer's company columns and sector.
    portfolio: DataFrame
    # Features plus the risk score, band and reason.
    scored: DataFrame

    def __init__(self) -> None:
        self._pinned: set[str] = set()

    @cached_property
    def timeline(self) -> DataFrame:
        return build_indicator_timeline(self.indicators)

    @cached_property
    def calendar(self) -> DataFrame:
        return sentiment_calendar(self.news)

    @cached_property
    def features(self) -> DataFrame:
        # Materialize both lookup tables first so Spark does not replan the large join after each of their stages.
        portfolio, _ = run_in_parallel(
            lambda: self.portfolio, lambda: self.pin(*_SMALL_PARTS)
        )
        return with_features(portfolio, self.timeline, self.calendar)

    @cached_property
    def profiles(self) -> DataFrame:
        return profile_payers(self.receivables)

    def narrow(self, *column_names: str) -> Self:
        """Prune the receivables to the ID and the given columns, so a later ``pin`` sorts and writes less data.

        Validation still uses all columns.
        """
        self.receivables = self.receivables.select("id_boleto", *column_names)
        return self

    def pin(self, *names: str) -> Self:
        """Materialize the named DataFrames in parallel, so jobs that reuse them avoid recomputation."""
        run_in_parallel(
            *(partial(self._pin, name) for name in names if name not in self._pinned)
        )
        return self

    def _pin(self, name: str) -> None:
        df = getattr(self, name)
        if name == "receivables":
            bucket_spec = BucketSpec.as_shuffled(
                df.sparkSession, tables.RECEIVABLES.bucket_key
            )
            self.receivables = bucket_spec.write(
                df, scratch_path(df.sparkSession, name)
            )
        # The calendar is always materialized on first access.
        elif name != "calendar":
            setattr(
                self,
                name,
                checkpoint(df) if name in _SMALL_PARTS else materialize_to_parquet(df),
            )
        self._pinned.add(name)


class RawBook(Book):
    """A book built from the raw inputs in ``folder``, scored and segmented with the pretrained models there."""

    def __init__(
        self, spark: SparkSession, folder: str, as_of: date = EXPORT_DATE
    ) -> None:
        super().__init__()
        self.inputs = RawInputs(spark, folder)
        self.as_of = as_of

    @cached_property
    def companies(self) -> DataFrame:
        return accepted_companies(validate_companies(self.inputs.read("companies")))

    @cached_property
    def hot_payers(self) -> list[int]:
        return detect_hot_keys(self.inputs.read("receivables"), "id_pagador")

    @cached_property
    def checked_receivables(self) -> DataFrame:
        companies = shuffle_hash_if_large(
            self.companies, self.inputs.read("companies").count()
        )
        return validate_receivables(
            self.inputs.read("receivables"), companies, self.as_of, self.hot_payers
        )

    @cached_property
    def receivables(self) -> DataFrame:
        return accepted_receivables(self.checked_receivables, self.as_of)

    @cached_property
    def portfolio(self) -> DataFrame:
        return with_sector(self.receivables)

    @cached_property
    def indicators(self) -> DataFrame:
        return get_current_indicators(self.inputs.read("macro_responses"))

    @cached_property
    def word_lists(self) -> WordLists:
        return WordLists.from_table(self.inputs.read("word_lists"))

    @cached_property
    def news_policy(self) -> NewsFilterConfig:
        return NewsFilterConfig.from_word_lists(self.word_lists, self.as_of)

    @cached_property
    def news(self) -> DataFrame:
        return build_all_news(
            self.inputs.read("rss_items"),
            self.inputs.read("search_items"),
            self.news_policy,
        )

    @cached_property
    def forest(self) -> NodeForest:
        return NodeForest.from_table(self.inputs.read("risk_trees"), inline=True)

    @cached_property
    def segment_model(self) -> SegmentModel:
        return SegmentModel.from_table(self.inputs.read("segment_model"))

    @cached_property
    def scored(self) -> DataFrame:
        return with_scores(*run_in_parallel(lambda: self.features, lambda: self.forest))


class StoredBook(Book):
    """A book backed by warehouse tables and stored scores. Each table is only required when first accessed."""

    def __init__(self, warehouse: Warehouse) -> None:
        super().__init__()
        self.warehouse = warehouse

    def pin_payers(self) -> Self:
        """Prepare the portfolio for repeated full scans, preserving its bucketing.

        If the companies table is too large to broadcast, only the receivables' ID columns are shuffled for the payer
        join, and only once per load. After a merge, only the changed receivables are shuffled.
        """
        if fits_broadcast(self.companies.count()):
            self.portfolio = with_payer(self.receivables, broadcast(self.companies))
            return self
        unchanged, changed = split_receivables(self.warehouse)
        df = unchanged.join(self._loaded_payers(), "id_boleto")
        if len(self.warehouse.table(tables.RECEIVABLES).parts()) > 1:
            changed = with_payer(
                changed, self.companies, detect_hot_keys(changed, "id_pagador")
            ).select(*df.columns)
            bucket_spec = self.warehouse.table(tables.RECEIVABLE_PAYERS).next_buckets()
            df = bucket_spec.write(
                df, scratch_path(self.warehouse.spark, "portfolio"), changed
            )
        self.portfolio = with_sector(df)
        return self

    def _loaded_payers(self) -> DataFrame:
        """Return payer columns for the ledger's base load, cached until the ledger or companies table is rewritten."""
        ledger = self.warehouse.table(tables.RECEIVABLES)
        payers = self.warehouse.table(tables.RECEIVABLE_PAYERS)
        base_parts = ledger.parts()[:1]
        sources = [*base_parts, *self.warehouse.table(tables.COMPANIES).parts()]
        if payers.notes().get("sources") == sources:
            return payers.read()
        ids = ledger.read_parts(base_parts).select("id_boleto", "id_pagador")
        enriched = with_payer(
            ids, self._stored(tables.COMPANIES), detect_hot_keys(ids, "id_pagador")
        )
        return payers.draft(enriched, sources=sources).publish()

    def _stored(self, spec: TableSpec) -> DataFrame:
        self.warehouse.require(spec)
        return self.warehouse.table(spec).read()

    @cached_property
    def companies(self) -> DataFrame:
        return self._stored(tables.COMPANIES)

    @cached_property
    def receivables(self) -> DataFrame:
        return stored_receivables(self.warehouse)

    @cached_property
    def portfolio(self) -> DataFrame:
        return with_payer(
            self.receivables,
            self.companies,
            detect_hot_keys(self.receivables, "id_pagador"),
        )

    @cached_property
    def indicators(self) -> DataFrame:
        return self._stored(tables.INDICATORS)

    @cached_property
    def news(self) -> DataFrame:
        return self._stored(tables.NEWS)

    @cached_property
    def scored(self) -> DataFrame:
        return self.features.join(
            latest_scores(self.warehouse).selectExpr("id_boleto", *SCORE_COLUMNS),
            "id_boleto",
        )
