"""File-based storage for versioned model sets."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from rillforge.errors import ModelNotFound
from rillforge.ml.models import Model, Segment
from rillforge.ml.specs import ModelSpec
from rillforge.session import map_concurrently
from rillforge.sources import storage

_COMPLETION_MARKER = "_COMPLETE"
_SEGMENTS_FILE = "segments.json"


@dataclass(frozen=True)
class ModelSet:
    """Models saved together as one version, keyed by name."""

    version: int
    models: dict[str, Model]

    def __getitem__(self, spec: ModelSpec) -> Model:
        return self.models[spec.name]


class ModelStore:
    """Stores standard MLlib pipelines under ``<folder>/<version>/<save number>/<model name>``.

    A save is committed by writing a completion marker after its last model. Saving a version again
    replaces it for subsequent readers but writes to a new save number, so the previous models stay
    loadable while the new save is in progress or if it fails.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self.folder = folder

    def save(self, version: int | str, models: Sequence[Model]) -> None:
        """Write models with their preprocessing stages and commit them as one version."""
        save_dir = self.stage(version, models)
        names = [model.spec.name for model in models]
        storage.write_json(
            self._spark, storage.join(save_dir, _COMPLETION_MARKER), names
        )

    def stage(self, version: int | str, models: Sequence[Model]) -> str:
        """Write models without committing them, and return their directory."""
        save_numbers = self._numbered(storage.join(self.folder, version))
        save_dir = storage.join(
            self.folder, version, int(save_numbers[0]) + 1 if save_numbers else 1
        )

        def write_model(model: Model) -> None:
            path = storage.join(save_dir, model.spec.name)
            model.pipeline.save(path)
            if model.segments:
                segments = [asdict(segment) for segment in model.segments]
                storage.write_json(
                    self._spark, storage.join(path, _SEGMENTS_FILE), segments
                )

        map_concurrently(self._spark, write_model, models)
        return save_dir

    def versions(self) -> list[int]:
        """Return the committed versions in ascending order, ignoring non-numeric names."""
        return sorted({version for version, _ in self._complete_saves()})

    def next_version(self) -> int:
        """Return the highest committed version plus one."""
        return next((version for version, _ in self._complete_saves()), 0) + 1

    def load_latest(self, specs: Sequence[ModelSpec]) -> ModelSet:
        """Load models from the highest committed version."""
        for version, save_dir in self._complete_saves():
            return self._load(version, save_dir, specs)
        raise ModelNotFound(
            f"{self.folder} holds no complete model version; train one first"
        )

    def load_version(self, version: int, specs: Sequence[ModelSpec]) -> ModelSet:
        """Load models from the given committed version."""
        for saved_version, save_dir in self._complete_saves():
            if saved_version == version:
                return self._load(version, save_dir, specs)
        raise ModelNotFound(f"{self.folder} holds no complete version {version}")

    def load_model(self, spec: ModelSpec) -> Model:
        """Load a single model from the highest committed version."""
        return self.load_latest([spec])[spec]

    def _load(
        self, version: int, save_dir: str, specs: Sequence[ModelSpec]
    ) -> ModelSet:
        def read_model(spec: ModelSpec) -> tuple[str, Model]:
            path = storage.join(save_dir, spec.name)
            if not storage.exists(self._spark, path):
                raise ModelNotFound(
                    f"Version {version} in {self.folder} has no {spec.name} model"
                )
            segments_path = storage.join(path, _SEGMENTS_FILE)
            has_segments = storage.exists(self._spark, segments_path)
            raw_segments = (
                storage.read_json(self._spark, segments_path) if has_segments else []
            )
            segments = tuple(Segment(**segment) for segment in raw_segments)
            return spec.name, Model(spec, PipelineModel.load(path), segments)

        return ModelSet(version, dict(map_concurrently(self._spark, read_model, specs)))

    def _complete_saves(self) -> Iterator[tuple[int, str]]:
        """Yield the version and directory of each committed save, newest first."""
        for version in self._numbered(self.folder):
            for save_number in self._numbered(storage.join(self.folder, version)):
                save_dir = storage.join(self.folder, version, save_number)
                if storage.exists(
                    self._spark, storage.join(save_dir, _COMPLETION_MARKER)
                ):
                    yield int(version), save_dir

    def _numbered(self, parent_dir: str) -> list[str]:
        """List the numeric entry names in a directory in descending numeric order."""
        names = storage.list_child_names(self._spark, parent_dir)
        return sorted(
            filter(re.compile("[0-9]+").fullmatch, names), key=int, reverse=True
        )
