"""Derived tables of one set of input tables, stored once and then read.

Scoring is the expensive step (dozens of regular expressions per record), so,
as in any serving setup, trust records and deserts are computed once per input
version, written as Parquet snapshots under the shared working folder
(``spark.checkpoint.dir``) and read back by every later job.  A snapshot is
keyed by a fingerprint of the input files (path, size, modification time), taken
anew by every job, so changed inputs give new snapshots and stale ones are never read.  Reading a
stored snapshot also cuts the long scoring lineage out of every later plan.
"""

from __future__ import annotations

import hashlib
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.coverage import district_deserts
from ..operators.refresh import text_digest
from ..operators.regions import (attach_postcode_region, dedupe_postcodes, facility_regions,
                                 list_regions, resolve_regions)
from ..operators.search import list_capabilities
from ..operators.seen import place_sketches
from ..operators.trust import TRUST_COLUMNS, score_records
from ..sources.tables import (materialize, read_facilities, read_snapshot, read_table, snapshot_exists,
                              spread_for_cpu, table_location, work_root, write_snapshot)


def _code_version() -> str:
    """Hash of the modules that define derived tables, so a code change gives new snapshots."""
    package = Path(__file__).resolve().parent.parent
    parts = sorted(list((package / "functions").glob("*.py")) + list((package / "operators").glob("*.py"))
                   + [package / "plans" / "workspace.py"])
    digest = hashlib.sha256()
    for path in parts:
        digest.update(path.name.encode())
        digest.update(path.read_bytes())
    return digest.hexdigest()[:16]


# Part of every snapshot key.
DERIVED_VERSION = _code_version()
# Session setting naming the folder for derived tables (default: under spark.checkpoint.dir).
ROOT_SETTING = "carelens.derived.root"

# Columns stored with each trust record for search, regional grouping and later deliveries.
REGION_COLUMNS = ["postcode", "pin_state", "pin_district", "region_source", "region_state",
                  "region_district", "text_digest"]


def _fingerprint(spark: SparkSession, locations: list[str]) -> str:
    """Hash of the input files' paths, sizes and modification times.

    The listing uses the ``binaryFile`` source without its content column, so no file is
    opened, and sums a hash per file, so one row comes back however many files there are.
    """
    parts = [DERIVED_VERSION]
    for location in locations:
        files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(location)
        file = F.xxhash64("path", "length", "modificationTime")
        parts.append(f"{location}|{files.agg(F.count('*'), F.sum(file.cast('decimal(38,0)'))).first()}")
    return hashlib.sha256("\n".join(parts).encode()).hexdigest()[:24]


class Workspace:
    """Input tables under ``tables_dir`` and their stored derived tables.

    ``root`` defaults to the session setting ``carelens.derived.root``, else to
    a folder under the session's shared working folder; either way a
    subfolder per input fingerprint holds the snapshots.
    """

    def __init__(self, spark: SparkSession, tables_dir: str, root: str | None = None):
        self.spark = spark
        self.tables_dir = tables_dir.rstrip("/")
        self._root = root

    @property
    def root(self) -> str:
        """The folder of the derived tables; the inputs are looked at only when one is asked for."""
        if self._root is None:
            key = _fingerprint(self.spark, [self.location("facilities"), self.location("pincode_directory")])
            base = self.spark.conf.get(ROOT_SETTING, None) or f"{work_root(self.spark)}/carelens-derived"
            self._root = f"{base.rstrip('/')}/{key}"
        return self._root.rstrip("/")

    # Inputs -----------------------------------------------------------------
    def location(self, name: str) -> str:
        return table_location(self.tables_dir, name)

    def table(self, name: str) -> DataFrame:
        """An input table."""
        read = read_facilities if name == "facilities" else read_table
        return read(self.spark, self.location(name))

    def questions(self) -> DataFrame:
        """The questions table, dealt evenly: its file is small, so a scan would leave all matching to one task.

        The dealt rows are kept, since Spark would otherwise read responses before dealing, to filter by them.
        """
        return materialize(spread_for_cpu(self.table("questions"), self.location("questions")))

    # Derived tables -----------------------------------------------------------
    def derived_location(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _stored(self, name: str, build) -> DataFrame:
        """The snapshot ``name``, built and written first if no complete one exists."""
        loc = self.derived_location(name)
        if not snapshot_exists(self.spark, loc):
            write_snapshot(build(), loc)
        return read_snapshot(self.spark, loc)

    def build_trust_records(self) -> DataFrame:
        """Scored facilities rows with their postcode region and resolved region."""
        located = attach_postcode_region(self.table("facilities"), dedupe_postcodes(self.table("pincode_directory")))
        with_pins = resolve_regions(spread_for_cpu(located, self.location("facilities")))
        with_pins = with_pins.select(
            "*", F.col("address_zipOrPostcode").alias("postcode"),
            F.col("source").alias("region_source"), F.col("resolved_state").alias("region_state"),
            F.col("resolved_district").alias("region_district"),
            text_digest(with_pins).alias("text_digest"))
        return score_records(with_pins, carry=tuple(REGION_COLUMNS), keep_pattern_hits=True)

    def rebuild_trust(self) -> DataFrame:
        """Score all facilities again, whatever is stored, and return the new facility_trust table."""
        write_snapshot(self.build_trust_records(), self.derived_location("trust_records"))
        return self.trust()

    def trust_records(self) -> DataFrame:
        """Trust records (14 columns), ``REGION_COLUMNS`` and pattern hits; one per facilities row."""
        return self._stored("trust_records", self.build_trust_records)

    def trust(self) -> DataFrame:
        """The facility_trust table."""
        return self.trust_records().select(*TRUST_COLUMNS)

    def deserts(self) -> DataFrame:
        """The district_desert table."""
        return self._stored("district_desert", lambda: district_deserts(self.trust()))

    def rebuild_deserts(self) -> DataFrame:
        """Classify all regions again and return the new district_desert table."""
        write_snapshot(district_deserts(self.trust()), self.derived_location("district_desert"))
        return self.deserts()

    def regions(self) -> DataFrame:
        """facility_regions of the inputs (not stored; a cheap join of two scans)."""
        return facility_regions(self.table("facilities"), self.table("pincode_directory"))

    def region_list(self) -> DataFrame:
        """The region picker's (state, district) pairs, stored."""
        return self._stored("region_list", lambda: list_regions(self.regions()))

    def capability_list(self) -> DataFrame:
        """Distinct capability names of the trust records, stored."""
        return self._stored("capability_list", lambda: list_capabilities(self.trust()))

    def delivered(self, name: str, build) -> DataFrame:
        """The derived table ``name`` as it is after the ``facility_reload`` delivery.

        It is stored under the delivery's fingerprint, so a delivery that was applied is not applied again.
        """
        return self._stored(f"{name}-{_fingerprint(self.spark, [self.location('facility_reload')])}", build)

    def delivery_sketches(self, name: str, rows: DataFrame) -> DataFrame:
        """Sketches per state of the delivery in table ``name``, stored for as long as its files stay the same."""
        base = self.spark.conf.get(ROOT_SETTING, None) or f"{work_root(self.spark)}/carelens-derived"
        location = f"{base.rstrip('/')}/seen-{_fingerprint(self.spark, [self.location(name)])}"
        if not snapshot_exists(self.spark, location):
            write_snapshot(place_sketches(rows), location)
        return read_snapshot(self.spark, location)
