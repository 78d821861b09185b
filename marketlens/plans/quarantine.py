"""Loading row by row: sound rows are stored for analysis, the others set aside with their reasons.

Where :mod:`marketlens.plans.load` accepts or rejects whole tables, this load
accepts or rejects rows.  A row whose parent is set aside goes with it, down to
the payments of an order whose customer is missing.

Each table is written once, to ``<store>/<table>.parquet/set_aside=false`` and
``.../set_aside=true``; the ``broken_rules`` of a row name every rule it breaks.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators.categories import missing_categories
from marketlens.operators.constraints import broken_rules
from marketlens.plans.load import deduplicated
from marketlens.schema import PRODUCTS, TABLES, TRANSLATION, TableSpec
from marketlens.sources.store import new_run_dir
from marketlens.sources.tables import Marketplace, table_path

REPORT = "table_name string, rows_read bigint, rows_dropped bigint, rows_quarantined bigint, rows_loaded bigint"


def with_broken_rules(spec: TableSpec, rows: DataFrame, parents: dict[str, DataFrame]) -> DataFrame:
    """``rows`` with the rules that each breaks; ``parents`` are the loaded tables that it may refer to."""
    judged = rows.withColumn("broken_rules", broken_rules(spec, rows))
    for k, ref in enumerate(spec.references):
        # Distinct rows with a constant are not partitioned by the key alone, so a hot parent's children can be split.
        known = parents[ref.parent].select(F.col(ref.parent_column).alias(f"_parent{k}"), F.lit(True).alias("_known")).distinct()
        dangling = F.col(ref.column).isNotNull() & F.col("_known").isNull()
        rules = F.when(dangling, F.array_append("broken_rules", F.lit(f"foreign_key:{ref.column}"))).otherwise(F.col("broken_rules"))
        judged = judged.join(known, F.col(ref.column) == F.col(f"_parent{k}"), "left").select(*rows.columns, rules.alias("broken_rules"))
    return judged


@dataclass
class QuarantinedStore:
    """A store of row-wise loaded tables."""

    spark: SparkSession
    folder: str

    def write(self, name: str, judged: DataFrame, mode: str = "errorifexists") -> None:
        side = F.size("broken_rules") > 0
        judged.withColumn("set_aside", side).write.mode(mode).partitionBy("set_aside").parquet(table_path(self.folder, name))

    def _rows(self, name: str) -> DataFrame:
        columns = [f"{f.name} {f.dataType.simpleString()}" for f in Marketplace(self.spark, self.folder).raw(name).schema.fields]
        schema = ", ".join([*columns, "broken_rules array<string>", "set_aside boolean"])
        return self.spark.read.schema(schema).parquet(table_path(self.folder, name))

    def loaded(self, name: str) -> DataFrame:
        return self._rows(name).where("not set_aside").drop("broken_rules", "set_aside")

    def quarantined(self, name: str) -> DataFrame:
        """The rows that were set aside, with all rules that each breaks."""
        return self._rows(name).where("set_aside").drop("set_aside")

    def marketplace(self) -> Marketplace:
        """The loaded rows as input for every analysis."""
        paths = {spec.name: f"{table_path(self.folder, spec.name)}/set_aside=false" for spec in TABLES}
        return Marketplace(self.spark, self.folder, deduplicated=True, paths=paths)


def load_rows(m: Marketplace, folder: str) -> tuple[DataFrame, QuarantinedStore]:
    """Load the tables of ``m`` into the new ``folder`` row by row; returns counts per table and the store.

    Repeats are removed first.  Before products are judged, every category that
    has no translation is added to the stored translations as its own name;
    these rows are not counted.
    """
    store, report = QuarantinedStore(m.spark, folder), []
    for spec in TABLES:
        rows = deduplicated(spec, m.raw_with_position(spec.name))
        if spec is PRODUCTS:
            name = F.col("product_category_name")
            known = m.raw(TRANSLATION.name)
            added = missing_categories(rows, known).select(name, name.alias("product_category_name_english"))
            store.write(TRANSLATION.name, with_broken_rules(TRANSLATION, added, {}), mode="append")
        parents = {ref.parent: store.loaded(ref.parent) for ref in spec.references}
        store.write(spec.name, with_broken_rules(spec, rows, parents))
        sides = {row.set_aside: row["count"] for row in store._rows(spec.name).groupBy("set_aside").count().collect()}
        aside, loaded = sides.get(True, 0), sides.get(False, 0)
        if not loaded:  # an empty side, so that readers find one
            m.raw(spec.name).limit(0).write.mode("append").parquet(f"{table_path(folder, spec.name)}/set_aside=false")
        read = m.raw(spec.name).count()
        report.append((spec.name, read, read - aside - loaded, aside, loaded))
    return m.spark.createDataFrame(report, REPORT), store


def quarantine_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load all nine tables of a folder row by row and report counts per table."""
    return load_rows(Marketplace(spark, base_dir), new_run_dir(spark, "quarantine_load"))[0]
