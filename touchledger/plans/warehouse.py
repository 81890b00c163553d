"""Storage layout of the layers, and the manifests that tell complete writes from partial ones."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from json import JSONDecodeError
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession

from touchledger.functions.clock import Bucketing
from touchledger.layers.touchpoints import campaign_touchpoints
from touchledger.layers.user_journeys import journey_segments, user_journeys
from touchledger.session import run_concurrently
from touchledger.sources import filesystem, sinks
from touchledger.sources.revised import UpsertTable


class GoldLayer(NamedTuple):
    """A gold table's primary key and build function, which needs all silver rows of each user."""

    keys: tuple[str, ...]
    build: Callable[[DataFrame], DataFrame]


GOLD_LAYERS = {
    "user_journeys": GoldLayer(("uid",), user_journeys),
    "journey_segments": GoldLayer(("uid", "segment_no"), journey_segments),
    "campaign_touchpoints": GoldLayer(("impression_id",), campaign_touchpoints),
}
DEFAULT_GOLD_LAYERS = ("user_journeys", "campaign_touchpoints")

# Bronze is named like an input table so that queries can use `<root>/bronze` as a data directory.
LAYER_FOLDERS = {
    "bronze": "bronze/impressions.parquet",
    "silver": "silver/clean_impressions",
    **{layer: f"gold/{layer}" for layer in GOLD_LAYERS},
}

QUALITY_REPORT_PATH = "reports/data_quality_report.json"
INGESTION_REPORT_PATH = "reports/ingestion.json"

_MANIFEST_FILE = "_seal.json"

BuildConfig = dict[str, Any]


@dataclass(frozen=True)
class Warehouse:
    """The bronze, silver and gold layers of one log, stored under a root directory.

    Silver and gold layers get a manifest just before they are committed. It records the build
    config (`recipe`), including the upstream build id, and the layer's own build id and file count.
    """

    spark: SparkSession
    root: str

    @property
    def report_path(self) -> str:
        """Path of the data quality report."""
        return filesystem.join(self.root, QUALITY_REPORT_PATH)

    @property
    def ingestion_path(self) -> str:
        """Path of the ingestion report, which records the files read and the lines skipped."""
        return filesystem.join(self.root, INGESTION_REPORT_PATH)

    def path(self, layer: str) -> str:
        """Return the Parquet directory of a layer, which is stable across runs."""
        return filesystem.join(self.root, LAYER_FOLDERS[layer])

    def read(self, layer: str) -> DataFrame:
        """Read the current rows of a layer, with any corrections applied."""
        if layer == "bronze":
            return sinks.read_table(self.spark, self.path(layer))
        return self.table(layer).read()

    def table(self, layer: str) -> UpsertTable:
        """Return silver or a gold layer as a table that supports upserts. Bronze is immutable."""
        path = self.path(layer)
        schema = sinks.read_table(self.spark, path).schema
        if layer == "silver":
            return UpsertTable(
                self.spark, path, schema, ["impression_id"], revision="update_id"
            )
        return UpsertTable(self.spark, path, schema, GOLD_LAYERS[layer].keys)

    def store(
        self, layer: str, df: DataFrame, build_config: BuildConfig | None = None
    ) -> None:
        """Write a layer and its manifest, replacing any previous version and its corrections."""
        path = self.path(layer)
        version = sinks.new_version(self.spark, path)
        sinks.write_draft(df, path, version)
        file_count = sinks.count_files(self.spark, sinks.version_folder(path, version))
        self._write_seal(
            layer,
            {"recipe": build_config or {}, "build_id": version, "files": file_count},
        )
        sinks.commit(self.spark, path, version)

    def reseal(self, layer: str, build_config: BuildConfig) -> None:
        """Record in the manifest that corrections brought a layer in line with `build_config`."""
        self._write_seal(layer, {**self._read_seal(layer), "recipe": build_config})

    def build_id(self, layer: str) -> str | None:
        """Return a layer's build id, or None if it is missing, partially written or corrupt."""
        version = sinks.current_version(self.spark, self.path(layer))
        if version is None or layer == "bronze":
            return version
        manifest = self._read_seal(layer)
        if not manifest or version < manifest["build_id"]:
            return None
        was_compacted = version > manifest["build_id"]
        is_complete = was_compacted or manifest["files"] == sinks.count_files(
            self.spark, self.path(layer)
        )
        return manifest["build_id"] if is_complete else None

    def recipe(self, layer: str) -> BuildConfig:
        """Return the build config from a layer's manifest, or an empty dict if there is none."""
        return self._read_seal(layer).get("recipe", {})

    def is_made_by(self, layer: str, build_config: BuildConfig) -> bool:
        """Return whether a layer is complete, intact and up to date with `build_config`."""
        return self.build_id(layer) is not None and self.recipe(layer) == build_config

    def bucketing(self) -> Bucketing:
        """Return silver's day and hour bucketing mode. Corrections must use the same mode."""
        return self.recipe("silver").get("bucketing", "nearest")

    def gold_recipe(self) -> BuildConfig:
        """Return the build config of a gold layer in sync with silver and all its corrections."""
        change_marker = self.table("silver").change_mark()
        return {"silver": self.build_id("silver"), "corrections": change_marker}

    def build_gold(self, gold: Sequence[str]) -> tuple[str, ...]:
        """Rebuild the gold layers that are incomplete or stale, and return their names.

        Layers are built concurrently, so a failure in one does not block the others.
        """
        build_config = self.gold_recipe()
        silver = self.read("silver")
        stale_layers = tuple(
            layer
            for layer in dict.fromkeys(gold)
            if not self.is_made_by(layer, build_config)
        )

        def build_layer(layer: str) -> None:
            self.store(layer, GOLD_LAYERS[layer].build(silver), build_config)

        run_concurrently(
            self.spark, *(partial(build_layer, layer) for layer in stale_layers)
        )
        return stale_layers

    def compact(self, gold: Sequence[str]) -> None:
        """Compact silver and the gold layers so their Parquet directories include all corrections."""
        run_concurrently(
            self.spark, *(self.table(layer).compact for layer in {"silver", *gold})
        )

    def _write_seal(self, layer: str, manifest: dict) -> None:
        sinks.write_json_report(self.spark, self._seal_path(layer), manifest)

    def _read_seal(self, layer: str) -> dict:
        try:
            return sinks.read_json_report(self.spark, self._seal_path(layer))
        except (FileNotFoundError, JSONDecodeError):
            return {}

    def _seal_path(self, layer: str) -> str:
        return filesystem.join(self.path(layer), _MANIFEST_FILE)
