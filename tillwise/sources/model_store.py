"""Versioned model storage with one row of parameters per version. The highest `model_id` is current."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from tillwise.functions.literals import local_table
from tillwise.models.value import ValueModel
from tillwise.session import run_concurrently
from tillwise.sources.outputs import (
    is_complete,
    writer_with_success_marker,
    write_parquet,
)
from tillwise.sources.tables import SCHEMAS


class NoModelError(LookupError):
    """Raised when no saved model is available for scoring."""


def get_current_version(versions: DataFrame) -> Row:
    """Return the row with the highest `model_id`."""
    latest_version = versions.orderBy(desc("model_id")).first()
    if latest_version is None:
        raise NoModelError("no model has been saved yet; run the training job first")
    return latest_version


def get_current_model(versions: DataFrame) -> ValueModel:
    """Build the model from the row returned by `get_current_version`."""
    return ValueModel.from_record(get_current_version(versions))


def get_model(versions: DataFrame, model_id: int | None) -> ValueModel:
    """Return the model with the given id, or the current model if `model_id` is None."""
    return get_current_model(
        versions if model_id is None else versions.filter(col("model_id") == model_id)
    )


@dataclass(frozen=True)
class ModelStore:
    """A directory containing the `stored_models` table and each version's artifacts under `model-<id>`."""

    spark: SparkSession
    folder: str

    @property
    def _table(self) -> str:
        return f"{self.folder}/stored_models.parquet"

    def start_with(self, versions: DataFrame) -> None:
        """Seed the store with existing versions, unless it is already initialised."""
        if not is_complete(self.spark, self._table):
            writer_with_success_marker(versions).parquet(self._table)

    def versions(self) -> DataFrame:
        """Return all saved model versions."""
        if not is_complete(self.spark, self._table):
            return local_table(self.spark, [], SCHEMAS["stored_models"])
        return self.spark.read.schema(SCHEMAS["stored_models"]).parquet(self._table)

    def save(self, model: ValueModel, artifacts: Mapping[str, DataFrame]) -> int:
        """Save a new version and return its id. Its row is written last, so a partial save never becomes current."""
        model_id = (self.versions().agg(F.max("model_id")).first()[0] or 0) + 1
        version_dir = f"{self.folder}/model-{model_id}"
        run_concurrently(
            self.spark,
            *(
                partial(write_parquet, df, version_dir, name)
                for name, df in artifacts.items()
            ),
        )
        new_version = local_table(
            self.spark, [(model_id, *model.parameters())], SCHEMAS["stored_models"]
        )
        writer_with_success_marker(new_version).mode("append").parquet(self._table)
        return model_id

    def evidence(self, model_id: int, name: str) -> DataFrame:
        """Read an artifact table saved with a model version."""
        return self.spark.read.parquet(f"{self.folder}/model-{model_id}/{name}.parquet")
