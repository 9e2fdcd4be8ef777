"""Versioned model storage: a table of product vectors and a JSON file of weights per version."""

from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession

from sessionscore.errors import MissingModelError
from sessionscore.functions.scoring import Weights
from sessionscore.operators.catalogue import with_energy
from sessionscore.sources import files, schemas

DEFAULT_VERSION = "v1"

_VECTORS_DIR = "vectors"
_SHARED_VECTORS_FILE = "vectors.json"
_WEIGHTS_FILE = "weights.json"


@dataclass(frozen=True)
class Model:
    """The product vectors and weights needed to score with a model version."""

    version: str
    vectors: DataFrame
    weights: Weights


@dataclass(frozen=True)
class ModelStore:
    """A folder of model versions, laid out as ``<version>/save=N/{vectors, weights.json}``.

    Saving a version again replaces it for every later load. The earlier files stay where they
    are, so a live job that has loaded them is not disturbed.
    """

    spark: SparkSession
    path: str

    def save(
        self,
        version: str,
        vectors: DataFrame | None = None,
        weights: Weights | None = None,
        vectors_of: str | None = None,
    ) -> None:
        """Atomically publish vectors, weights or both.

        Saving only weights keeps the version's vectors. Saving only vectors invalidates its
        weights, which were fitted to the previous energies. Each product's energy is precomputed
        and stored with its vector, so scoring does not have to read the vectors. ``vectors_of``
        names a version whose current vectors are referenced instead of copied.
        """
        if vectors is None and weights is None:
            raise ValueError("Give vectors, weights or both to save")
        with files.staging_folder(self.spark, f"{self.path}/{version}") as staging:
            if vectors is not None:
                vectors_df = with_energy(vectors.select("word", "vector"))
                vectors_df.write.parquet(f"{staging.path}/{_VECTORS_DIR}")
            elif vectors_of is not None:
                shared_dir = self._vector_folder(vectors_of, self._saves(vectors_of))
                link = {"folder": shared_dir.removeprefix(f"{self.path}/")}
                files.write_json(
                    self.spark, f"{staging.path}/{_SHARED_VECTORS_FILE}", link
                )
            if weights is not None:
                weights_dict = asdict(weights)
                if not weights.depth_w:
                    del weights_dict["depth_w"]
                files.write_json(
                    self.spark, f"{staging.path}/{_WEIGHTS_FILE}", weights_dict
                )
            self._publish(staging, version, "save")

    def save_calibration(self, version: str, calibration_df: DataFrame) -> None:
        """Publish the mapping from the version's scores to purchase probabilities."""
        with files.staging_folder(self.spark, f"{self.path}/{version}") as staging:
            calibration_df.write.parquet(staging.path)
            self._publish(staging, version, "calibration")

    def versions(self) -> list[str]:
        """Return the saved version names in ascending order."""
        return [
            name for name in files.names(self.spark, self.path) if self._saves(name)
        ]

    def load(self, version: str) -> Model:
        """Load a version's vectors and weights. Raise `MissingModelError` if either is missing."""
        save_dirs = self._saves(version)
        weights = self._weights(version, save_dirs)
        return Model(version, self._vectors(version, save_dirs), weights)

    def load_vectors(self, version: str) -> DataFrame:
        """Load the version's ``word``, ``vector`` and ``energy`` columns."""
        return self._vectors(version, self._saves(version))

    def load_weights(self, version: str) -> Weights:
        return self._weights(version, self._saves(version))

    def load_calibration(self, version: str) -> DataFrame:
        """Load the version's latest mapping from ``intent_score`` to ``probability``."""
        save_dirs = self._saves(version, "calibration")
        if not save_dirs:
            raise MissingModelError(
                f"Model version {version} in {self.path} is not calibrated."
            )
        return self.spark.read.schema(schemas.CALIBRATION).parquet(save_dirs[0])

    def _publish(self, staging: files.ManagedFolder, version: str, kind: str) -> None:
        """Move a staging directory to the next available ``<kind>=N`` path."""
        version_dir = f"{self.path}/{version}"
        revision = (
            max(files.list_partition_numbers(self.spark, version_dir, kind), default=0)
            + 1
        )
        while not staging.move_to(f"{version_dir}/{kind}={revision}"):
            revision += 1

    def _saves(self, version: str, kind: str = "save") -> list[str]:
        """Return a version's ``<kind>=N`` directories, newest first."""
        version_dir = f"{self.path}/{version}"
        return [
            f"{version_dir}/{kind}={n}"
            for n in reversed(
                files.list_partition_numbers(self.spark, version_dir, kind)
            )
        ]

    def _vector_folder(self, version: str, save_dirs: list[str]) -> str:
        for save_dir in save_dirs:
            if files.exists(self.spark, f"{save_dir}/{_VECTORS_DIR}"):
                return f"{save_dir}/{_VECTORS_DIR}"
            if files.exists(
                self.spark, link_path := f"{save_dir}/{_SHARED_VECTORS_FILE}"
            ):
                return f"{self.path}/{files.read_json(self.spark, link_path)['folder']}"
        raise self._missing(version, "product vectors")

    def _vectors(self, version: str, save_dirs: list[str]) -> DataFrame:
        reader = self.spark.read.schema(f"{schemas.VECTORS}, energy double")
        return reader.parquet(self._vector_folder(version, save_dirs))

    def _weights(self, version: str, save_dirs: list[str]) -> Weights:
        if not save_dirs or not files.exists(
            self.spark, f"{save_dirs[0]}/{_WEIGHTS_FILE}"
        ):
            raise self._missing(version, "weights")
        return Weights(**files.read_json(self.spark, f"{save_dirs[0]}/{_WEIGHTS_FILE}"))

    def _missing(self, version: str, artifact: str) -> MissingModelError:
        return MissingModelError(
            f"Model version {version} in {self.path} has no {artifact}. Train or publish it first."
        )
