"""Build runs over tables that are published by name, and the checks declared on them.

Every model takes one path, ``Build.run_model``: compute, tag, write, check, switch. Readers see the new table
only after its checks; a staged table whose key is missing or repeated, or a mart that fails any check, never
replaces the version before. The next build finds the tables where this one left them.

The scheduled build runs the source checks, the three staging models with their checks, then the forecast mart with
its checks, and the restricted revenue table. A model is skipped when a check on anything it reads fails or is
skipped, and a skipped model's checks are skipped. The checks of one table are one-row aggregates whose union is a
single Spark job.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stagemart.functions.measures import ACCEPTED_STAGES, STAGE_BUCKETS
from stagemart.operators.governance import column_tags, mask_columns, stored_classification, tag_columns
from stagemart.operators.incremental import IncrementalResult, ntz_literal, shared_rows
from stagemart.operators.quality import (
    accepted_values_failures,
    contract_lines,
    key_profile,
    not_null_failures,
    relationships_failures,
    unique_failures,
)
from stagemart.plans import staging
from stagemart.plans.context import Staging
from stagemart.plans.event_dates import EVENT_DATE, changed_dates, with_event_date
from stagemart.plans.mart import (
    MART_CONTRACT,
    MART_TABLE,
    OPPORTUNITY_CLASSIFICATION,
    publishable_mart,
    restricted_revenue,
    tags_of,
)
from stagemart.sources.catalog import Catalog
from stagemart.sources.tables import ACCOUNT_STAGED_PREV, OPPORTUNITY_STAGED_PREV, PAGE_VIEW_STAGED_PREV, Sources

SOURCE_ACCOUNT, SOURCE_OPPORTUNITY, SOURCE_PAGE_VIEWS = "source_account", "source_opportunity", "source_page_views"
ACCOUNTS, OPPORTUNITIES, PAGE_VIEWS, PIPELINE, TAG_DEMO = "accounts", "opportunities", "page_views", "pipeline", "tag_demo"
TABLE_NAMES = {ACCOUNTS: "accounts", OPPORTUNITIES: "opportunities", PAGE_VIEWS: "page_views", PIPELINE: MART_TABLE, TAG_DEMO: "tag_demo"}

# Model -> what it reads.
MODEL_READS = {
    ACCOUNTS: (SOURCE_ACCOUNT,),
    OPPORTUNITIES: (SOURCE_OPPORTUNITY,),
    PAGE_VIEWS: (SOURCE_PAGE_VIEWS,),
    PIPELINE: (OPPORTUNITIES, ACCOUNTS),
    TAG_DEMO: (SOURCE_ACCOUNT,),
}
MODEL_ORDER = [ACCOUNTS, OPPORTUNITIES, PAGE_VIEWS, PIPELINE, TAG_DEMO]


@dataclass(frozen=True)
class DataTest:
    """A declared check on one column of one table; ``reads`` are the tables it needs."""

    name: str
    kind: str  # not_null | unique | relationships | accepted_values
    subject: str
    column: str
    parent: str | None = None
    parent_field: str | None = None
    values: tuple[str, ...] = ()

    @property
    def reads(self) -> tuple[str, ...]:
        return (self.subject,) if self.parent is None else (self.subject, self.parent)

    @property
    def guards(self) -> bool:
        """Whether a failure keeps the new table from replacing the old one."""
        return self.kind in ("not_null", "unique") or self.subject == PIPELINE

    def failures(self, tables: dict[str, DataFrame]) -> DataFrame:
        df = tables[self.subject]
        if self.kind == "not_null":
            out = not_null_failures(df, self.column)
        elif self.kind == "unique":
            out = unique_failures(df, self.column)
        elif self.kind == "relationships":
            out = relationships_failures(df, self.column, tables[self.parent], self.parent_field)
        elif self.kind == "accepted_values":
            out = accepted_values_failures(df, self.column, list(self.values))
        else:
            raise ValueError(f"unknown check kind {self.kind}")
        return out.select(F.lit(self.name).alias("test"), F.col("failures"))


# The fifteen declared checks, in declaration order.
DECLARED_TESTS = [
    DataTest("source_account_id_not_null", "not_null", SOURCE_ACCOUNT, "account_id"),
    DataTest("source_account_id_unique", "unique", SOURCE_ACCOUNT, "account_id"),
    DataTest("source_opportunity_id_not_null", "not_null", SOURCE_OPPORTUNITY, "opportunity_id"),
    DataTest("source_opportunity_id_unique", "unique", SOURCE_OPPORTUNITY, "opportunity_id"),
    DataTest("accounts_account_id_not_null", "not_null", ACCOUNTS, "account_id"),
    DataTest("accounts_account_id_unique", "unique", ACCOUNTS, "account_id"),
    DataTest("opportunities_opportunity_id_not_null", "not_null", OPPORTUNITIES, "opportunity_id"),
    DataTest("opportunities_opportunity_id_unique", "unique", OPPORTUNITIES, "opportunity_id"),
    DataTest("opportunities_account_id_relationships", "relationships", OPPORTUNITIES, "account_id", ACCOUNTS, "account_id"),
    DataTest("opportunities_stage_name_accepted_values", "accepted_values", OPPORTUNITIES, "stage_name", values=tuple(ACCEPTED_STAGES)),
    DataTest("page_views_event_id_not_null", "not_null", PAGE_VIEWS, "event_id"),
    DataTest("page_views_event_id_unique", "unique", PAGE_VIEWS, "event_id"),
    DataTest("pipeline_opportunity_id_not_null", "not_null", PIPELINE, "opportunity_id"),
    DataTest("pipeline_opportunity_id_unique", "unique", PIPELINE, "opportunity_id"),
    DataTest("pipeline_stage_bucket_accepted_values", "accepted_values", PIPELINE, "pipeline_stage_bucket", values=tuple(STAGE_BUCKETS)),
]

TEST_RESULT_SCHEMA = T.StructType(
    [T.StructField("test", T.StringType()), T.StructField("failures", T.LongType()), T.StructField("status", T.StringType())]
)
NODE_SCHEMA = T.StructType(
    [
        T.StructField("node", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("failures", T.LongType()),
    ]
)


def failure_frames(tests: list[DataTest], tables: dict[str, DataFrame]) -> DataFrame:
    """(test, failures) of every test as one DataFrame.

    A not-null and a unique check on the same column share one grouping on that column.
    """
    frames = []
    keyed: dict[tuple[str, str], list[DataTest]] = {}
    for t in tests:
        if t.kind in ("not_null", "unique"):
            keyed.setdefault((t.subject, t.column), []).append(t)
        else:
            frames.append(t.failures(tables))
    for (subject, column), group in keyed.items():
        profile = key_profile(tables[subject], column)
        rows = [
            F.struct(F.lit(t.name).alias("test"), F.col("nulls" if t.kind == "not_null" else "duplicated").alias("failures"))
            for t in group
        ]
        frames.append(profile.select(F.explode(F.array(*rows)).alias("r")).select("r.test", "r.failures"))
    union = frames[0]
    for f in frames[1:]:
        union = union.unionByName(f)
    return union


def evaluate_tests(tests: list[DataTest], tables: dict[str, DataFrame]) -> dict[str, int]:
    """Failure counts of ``tests``, computed in one job."""
    if not tests:
        return {}
    return {r["test"]: int(r["failures"]) for r in failure_frames(tests, tables).collect()}


def test_report(tests: list[DataTest], tables: dict[str, DataFrame]) -> DataFrame:
    """(test, failures, status) for every test, as one lazily evaluated DataFrame."""
    union = failure_frames(tests, tables)
    status = F.when(F.col("failures") == 0, F.lit("pass")).otherwise(F.lit("fail"))
    return union.select("test", F.col("failures").cast("bigint"), status.alias("status"))


# -- build runs ----------------------------------------------------------------------------------
# Staged model -> its raw table, key, stamp, full refresh and incremental run.
STAGED = {
    ACCOUNTS: (SOURCE_ACCOUNT, staging.ACCOUNT_KEY, staging.SYNC_STAMP, staging.stage_accounts_full, staging.stage_accounts_incremental),
    OPPORTUNITIES: (
        SOURCE_OPPORTUNITY, staging.OPPORTUNITY_KEY, staging.SYNC_STAMP, staging.stage_opportunities_full, staging.stage_opportunities_incremental,
    ),
    PAGE_VIEWS: (SOURCE_PAGE_VIEWS, staging.PAGE_VIEW_KEY, staging.LOAD_STAMP, staging.stage_page_views_full, staging.stage_page_views_incremental),
}


PREVIOUS = {ACCOUNTS: ACCOUNT_STAGED_PREV, OPPORTUNITIES: OPPORTUNITY_STAGED_PREV, PAGE_VIEWS: PAGE_VIEW_STAGED_PREV}


def raw_tables(spark: SparkSession, folder: str, until: str | None = None) -> dict[str, DataFrame]:
    """The three raw tables; with ``until``, only rows stamped at or before it."""
    src = Sources(spark, folder)
    raw = {SOURCE_ACCOUNT: src.accounts_raw, SOURCE_OPPORTUNITY: src.opportunities_raw, SOURCE_PAGE_VIEWS: src.page_views_raw}
    if until is not None:
        raw = {source: raw[source].where(F.col(stamp) <= ntz_literal(until)) for source, _, stamp, _, _ in STAGED.values()}
    return raw


def adopt_previous(catalog: Catalog, folder: str) -> None:
    """Publish the staged tables that an earlier installation left in ``folder``, where none are published yet."""
    src = Sources(catalog.spark, folder)
    for model in STAGED:
        if not catalog.exists(TABLE_NAMES[model]):
            catalog.adopt(TABLE_NAMES[model], src.path(PREVIOUS[model]))


@dataclass
class ModelRun:
    """What one model's run wrote, how its checks went and whether readers see it."""

    table: DataFrame
    failures: dict[str, int]
    published: bool
    result: IncrementalResult | None = None


class Build:
    """Runs models over ``raw`` and publishes their tables in ``catalog``."""

    def __init__(self, catalog: Catalog, raw: dict[str, DataFrame], env: str | None = "prod", full_refresh: bool = False):
        self.catalog, self.raw, self.env, self.full_refresh = catalog, raw, env, full_refresh

    def read(self, name: str) -> DataFrame | None:
        """A raw table, or the published table of a model."""
        return self.raw[name] if name in self.raw else self.catalog.read(TABLE_NAMES[name])

    def run_model(self, model: str) -> ModelRun:
        """Compute ``model`` from the raw tables and the tables published now, and publish it."""
        result, parts = None, {}
        if model == PIPELINE:
            df = publishable_mart(self.read(OPPORTUNITIES), self.read(ACCOUNTS), self.env)
        elif model == TAG_DEMO:
            df = restricted_revenue(self.raw[SOURCE_ACCOUNT], self.env)
        else:
            source, _, _, full, incremental = STAGED[model]
            previous = None if self.full_refresh else self.read(model)
            if previous is None:
                df = full(self.raw[source])
            else:
                result = incremental(self.raw[source], previous.drop(EVENT_DATE))
                df = result.table
            if model == OPPORTUNITIES:
                df = tag_columns(df, tags_of(OPPORTUNITY_CLASSIFICATION), self.env)
            elif model == PAGE_VIEWS:
                df, parts = (with_event_date(df), {"by": EVENT_DATE}) if result is None else changed_dates(self.catalog, PAGE_VIEWS, result.delta)
        return self.publish(model, df, result, **parts)

    def publish(self, model: str, df: DataFrame, result: IncrementalResult | None = None, **parts) -> ModelRun:
        """Write ``df`` as the table of ``model``, check what was written, and let readers see it if it is sound."""
        table = TABLE_NAMES[model]
        version = self.catalog.write(table, df, **parts)
        written = self.catalog.read(version)
        tests = [t for t in DECLARED_TESTS if t.subject == model]
        tables = {name: self.read(name) for t in tests for name in t.reads if name != model}
        failures = evaluate_tests(tests, {**tables, model: written})
        sound = not any(failures[t.name] for t in tests if t.guards)
        if sound:
            self.catalog.switch(table, version)
        return ModelRun(written.drop(EVENT_DATE), failures, sound, result)


@dataclass
class BuildResult:
    """Status of every node of a build, and what each model that ran did."""

    nodes: list[tuple[str, str, str, int | None]] = field(default_factory=list)
    runs: dict[str, ModelRun] = field(default_factory=dict)

    @property
    def failed(self) -> bool:
        return any(status == "fail" for _, _, status, _ in self.nodes)

    def as_dataframe(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(self.nodes, NODE_SCHEMA)


def run_build(build: Build, models: Iterable[str] = tuple(MODEL_ORDER)) -> BuildResult:
    """Run ``models`` in dependency order with all checks they need, skipping what a failed or skipped check blocks."""
    models = [m for m in MODEL_ORDER if m in models]
    status: dict[str, str] = {}
    failures: dict[str, int | None] = {}
    blocked: set[str] = set()  # tables whose checks failed or were skipped
    runs: dict[str, ModelRun] = {}

    def settle(subject: str, counts: dict[str, int]) -> None:
        for t in DECLARED_TESTS:
            if t.subject == subject:
                # A check that compares with a skipped table is skipped as well.
                known = t.name in counts and all(status.get(r) != "skipped" for r in t.reads)
                failures[t.name] = counts[t.name] if known else None
                status[t.name] = "skipped" if not known else "pass" if counts[t.name] == 0 else "fail"
                if status[t.name] != "pass":
                    blocked.update(t.reads)

    for source in [s for s in build.raw if any(s in MODEL_READS[m] for m in models)]:
        tests = [t for t in DECLARED_TESTS if t.subject == source]
        settle(source, evaluate_tests(tests, build.raw))
    for model in models:
        if any(r in blocked or status.get(r) == "skipped" for r in MODEL_READS[model]):
            status[model] = "skipped"
            settle(model, {})
        else:
            runs[model] = build.run_model(model)
            status[model] = "success"
            settle(model, runs[model].failures)

    nodes = [(model, "model", status[model], None) for model in models]
    nodes += [(t.name, "test", status[t.name], failures[t.name]) for t in DECLARED_TESTS if t.name in status]
    return BuildResult(nodes, runs)


def deploy_build(spark: SparkSession, folder: str, env: str | None = "prod") -> DataFrame:
    """The scheduled build: incremental staging on top of the previous staged tables."""
    catalog = Catalog.of_run(spark, "deploy")
    adopt_previous(catalog, folder)
    return run_build(Build(catalog, raw_tables(spark, folder), env)).as_dataframe(spark)


def full_refresh_build(spark: SparkSession, folder: str, env: str | None = "prod") -> DataFrame:
    """The manual build that rebuilds every staging model from all raw rows."""
    build = Build(Catalog.of_run(spark, "full_refresh"), raw_tables(spark, folder), env, full_refresh=True)
    return run_build(build).as_dataframe(spark)


MERGE_SCHEMA = (
    "build int, table_name string, rows_before bigint, rows_after bigint, watermark_before timestamp_ntz, "
    "watermark_after timestamp_ntz, merged bigint, inserted bigint"
)


def merge_report(build: Build, number: int) -> list[tuple]:
    """Run all models of ``build`` and tell for each staged table what it held before and after and what was merged."""

    def size(model: str) -> tuple:
        return tuple(build.read(model).agg(F.count("*"), F.max(STAGED[model][2])).first())

    before = {model: (build.read(model), *size(model)) for model in STAGED}
    runs = run_build(build).runs
    rows = []
    for model, (stored, n, watermark) in before.items():
        merged = inserted = 0
        if model in runs and runs[model].published:
            delta, merged = runs[model].result.delta, runs[model].result.delta_rows
            key = STAGED[model][1]
            new, held = shared_rows(delta.select(key), stored.select(key), [key])
            inserted = merged - new.join(held, key, "left_semi").count()
        n_after, watermark_after = size(model)
        rows.append((number, TABLE_NAMES[model], n, n_after, watermark, watermark_after, merged, inserted))
    return rows


def continue_scheduled_builds(spark: SparkSession, folder: str, first_run: str = "2026-06-22 00:00:00", env: str | None = "prod") -> DataFrame:
    """Two scheduled builds in a row and what each merged into the staged tables.

    The first sees raw rows stamped up to ``first_run`` and starts from the staged tables in ``folder``; the second
    sees all raw rows and continues from the tables that the first published.
    """
    catalog = Catalog.of_run(spark, "scheduled")
    adopt_previous(catalog, folder)
    rows = merge_report(Build(catalog, raw_tables(spark, folder, first_run), env), 1)
    rows += merge_report(Build(catalog, raw_tables(spark, folder), env), 2)
    return spark.createDataFrame(rows, MERGE_SCHEMA)


def build_selected_model(
    spark: SparkSession, folder: str, model: str = OPPORTUNITIES, full_refresh: bool = False, env: str | None = "prod"
) -> DataFrame:
    """Run, publish and check one model on the tables that stand published, leaving all others alone."""
    catalog = Catalog.of_run(spark, "selected")
    adopt_previous(catalog, folder)
    return run_selected(Build(catalog, raw_tables(spark, folder), env, full_refresh), model).as_dataframe(spark)


def run_selected(build: Build, model: str) -> BuildResult:
    """One model and the checks declared on it, without source checks or other models."""
    run = build.run_model(model)
    tests = [(name, "test", "fail" if n else "pass", n) for name, n in run.failures.items()]
    return BuildResult([(model, "model", "success", None), *tests], {model: run})


def read_published(spark: SparkSession, database: str, table: str, role: str | None) -> DataFrame:
    """A published table as ``role`` may see it: columns are masked by the tags stored with the table."""
    df = spark.table(f"`{database}`.`{table}`")
    return mask_columns(df, role, stored_classification(df.schema))


def read_mart_after_build(spark: SparkSession, folder: str, role: str | None = "ANALYST", env: str | None = "prod") -> DataFrame:
    """The forecast mart that another session finds after the scheduled build of accounts, opportunities and mart.

    The mart of the run before is published first. The build replaces it only if all checks ahead of it pass.
    """
    catalog = Catalog.of_run(spark, "published")
    adopt_previous(catalog, folder)
    build = Build(catalog, raw_tables(spark, folder), env)
    build.run_model(PIPELINE)
    run_build(build, (ACCOUNTS, OPPORTUNITIES, PIPELINE))
    return read_published(spark.newSession(), catalog.database, MART_TABLE, role)


def run_data_tests(spark: SparkSession, folder: str) -> DataFrame:
    """All fifteen checks on the raw tables, the incrementally staged tables and the mart."""
    s = Staging(spark, folder)
    tables = {
        SOURCE_ACCOUNT: s.src.accounts_raw,
        SOURCE_OPPORTUNITY: s.src.opportunities_raw,
        ACCOUNTS: s.accounts,
        OPPORTUNITIES: s.opportunities,
        PAGE_VIEWS: s.page_views,
        PIPELINE: s.mart,
    }
    return test_report(DECLARED_TESTS, tables)


# -- governance and contract reports ---------------------------------------------------------------
TAG_SCHEMA = T.StructType(
    [T.StructField(n, T.StringType()) for n in ("table_name", "column_name", "tag", "tag_value")]
)


def published_tags(catalog: Catalog, tables: list[str]) -> list[tuple[str, str, str, str]]:
    """(table, column, tag, value) read back from each published table."""
    return [(name, c, tag, value) for name in tables for c, tag, value in column_tags(catalog.read(name).schema)]


def revops_mart_column_tags(spark: SparkSession, folder: str, env: str | None = "prod") -> DataFrame:
    """Tags carried by the published staged opportunities, mart and restricted revenue table in ``env``.

    Opportunities run twice, the second time as a merge into the published table. The tags are read back from the
    tables as written.
    """
    catalog = Catalog.of_run(spark, "tags")
    adopt_previous(catalog, folder)
    build = Build(catalog, raw_tables(spark, folder), env)
    for model in (ACCOUNTS, OPPORTUNITIES, PIPELINE, TAG_DEMO, OPPORTUNITIES):
        build.run_model(model)
    rows = published_tags(catalog, [TABLE_NAMES[m] for m in (OPPORTUNITIES, PIPELINE, TAG_DEMO)])
    return spark.createDataFrame(rows, TAG_SCHEMA)


CONTRACT_SCHEMA = T.StructType(
    [
        T.StructField("position", T.LongType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("expected_type", T.StringType()),
        T.StructField("actual_type", T.StringType()),
        T.StructField("ok", T.BooleanType()),
    ]
)


def enforce_revops_mart_contract(spark: SparkSession, folder: str) -> DataFrame:
    """Each declared mart column's expected and actual type, as the mart is computed before any cast."""
    mart = Staging(spark, folder).mart
    lines = contract_lines(mart.schema, MART_CONTRACT)
    return spark.createDataFrame(
        [(ln.position, ln.column_name, ln.expected_type, ln.actual_type, ln.ok) for ln in lines], CONTRACT_SCHEMA
    )


def main(argv: list[str] | None = None) -> int:
    """Run a build on the tables of a database and exit non-zero when any check fails.

    python -m stagemart.plans.build deploy|full-refresh|accounts|opportunities|page_views|pipeline <input folder> <database> [env]

    ``deploy`` continues from the tables that the last build published in the database. A model's name runs only that
    model. One line is printed for each node.
    """
    args = list(sys.argv[1:] if argv is None else argv)
    if len(args) < 3 or args[0] not in ("deploy", "full-refresh", *STAGED, PIPELINE):
        print(main.__doc__)
        return 2
    spark = SparkSession.builder.getOrCreate()
    what, folder, database, env = (*args, "prod")[:4]
    catalog = Catalog(spark, database)
    if what != "full-refresh":
        adopt_previous(catalog, folder)
    build = Build(catalog, raw_tables(spark, folder), env, full_refresh=what == "full-refresh")
    result = run_build(build) if what in ("deploy", "full-refresh") else run_selected(build, what)
    for node in result.nodes:
        print("\t".join("" if x is None else str(x) for x in node))
    return 1 if result.failed else 0


if __name__ == "__main__":
    sys.exit(main())
