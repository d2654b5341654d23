"""Staged tables and the mart of one environment, each computed at most once per job.

Reports read the incrementally staged tables and the mart; building them needs the previous staged
tables' watermarks and a materialised delta. ``Staging`` runs each model once on first use and
hands the same DataFrames to every report of the job.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from stagemart.operators.incremental import IncrementalResult
from stagemart.plans import staging
from stagemart.plans.mart import pipeline_mart
from stagemart.sources.tables import Sources


class Staging:
    """Incremental staging of the three models over one input folder, plus the forecast mart."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.src = Sources(spark, folder)

    @cached_property
    def accounts_run(self) -> IncrementalResult:
        return staging.stage_accounts_incremental(self.src.accounts_raw, self.src.accounts_prev)

    @cached_property
    def opportunities_run(self) -> IncrementalResult:
        return staging.stage_opportunities_incremental(self.src.opportunities_raw, self.src.opportunities_prev)

    @cached_property
    def page_views_run(self) -> IncrementalResult:
        return staging.stage_page_views_incremental(self.src.page_views_raw, self.src.page_views_prev)

    @property
    def accounts(self) -> DataFrame:
        return self.accounts_run.table

    @property
    def opportunities(self) -> DataFrame:
        return self.opportunities_run.table

    @property
    def page_views(self) -> DataFrame:
        return self.page_views_run.table

    @property
    def mart(self) -> DataFrame:
        return pipeline_mart(self.opportunities, self.accounts)

    @property
    def previous_mart(self) -> DataFrame:
        """The mart as the previous run's staged tables give it."""
        return pipeline_mart(self.src.opportunities_prev, self.src.accounts_prev)
