"""Training settings and parsing of their YAML parameter file."""

import json
from dataclasses import dataclass
from importlib import resources
from typing import Any

from pyspark.sql import SparkSession

from threadmood.sources import files

try:
    import yaml
except ImportError:
    yaml = None

# Cap the vocabulary size, because every scoring task holds the whole vocabulary in memory.
MAX_VOCABULARY = 250_000


@dataclass(frozen=True)
class Settings:
    """Configurable parameters for a training run."""

    test_size: float
    ngram_min: int
    ngram_max: int
    max_features: int
    learning_rate: float
    max_depth: int
    n_estimators: int

    def __post_init__(self) -> None:
        if not 0 < self.test_size < 1:
            raise ValueError("test_size must lie between 0 and 1")
        if not 1 <= self.ngram_min <= self.ngram_max:
            raise ValueError("ngram_range must be two rising positive integers")
        if not 1 <= self.max_features <= MAX_VOCABULARY:
            raise ValueError(f"max_features must lie between 1 and {MAX_VOCABULARY}")
        if not (self.learning_rate > 0 and self.n_estimators > 0):
            raise ValueError("learning_rate and n_estimators must be positive")

    def sections(self) -> dict[str, dict[str, Any]]:
        """Return the settings grouped by parameter file section."""
        return {
            "data_ingestion": {"test_size": self.test_size},
            "model_builder": {
                "ngram_range": [self.ngram_min, self.ngram_max],
                "max_features": self.max_features,
                "learning_rate": self.learning_rate,
                "max_depth": self.max_depth,
                "n_estimators": self.n_estimators,
            },
        }

    def to_yaml(self) -> str:
        """Serialise the settings to YAML in the parameter file format."""
        _require_yaml()
        return yaml.safe_dump(self.sections(), sort_keys=False)


def load_settings(spark: SparkSession, path: str | None = None) -> Settings:
    """Load settings from a parameter file, defaulting to the bundled ``params.yaml``."""
    if path is None:
        yaml_text = (
            resources.files("threadmood").joinpath("params.yaml").read_text("utf-8")
        )
    else:
        yaml_text = files.read_bytes(spark, path).decode()
    values = parse_typed_settings(yaml_text)
    invalid_fields = [name for name, value in values.items() if value is None]
    if invalid_fields:
        raise ValueError(
            f"parameter file {path} has no usable value for {', '.join(invalid_fields)}"
        )
    return Settings(**values)


def parse_typed_settings(yaml_text: str | None) -> dict[str, int | float | None]:
    """Parse settings from YAML, using None for values that are missing or of the wrong type."""
    config = _parse_yaml(yaml_text)
    ingestion_config = _as_dict(config.get("data_ingestion"))
    model_config = _as_dict(config.get("model_builder"))
    ngram_range = model_config.get("ngram_range")
    if (
        not isinstance(ngram_range, list)
        or len(ngram_range) != 2
        or None in map(_as_int, ngram_range)
    ):
        ngram_range = [None, None]
    return {
        "test_size": _as_float(ingestion_config.get("test_size")),
        "ngram_min": ngram_range[0],
        "ngram_max": ngram_range[1],
        "max_features": _as_int(model_config.get("max_features")),
        "learning_rate": _as_float(model_config.get("learning_rate")),
        "max_depth": _as_int(model_config.get("max_depth")),
        "n_estimators": _as_int(model_config.get("n_estimators")),
    }


def serialise_sections(yaml_text: str | None) -> dict[str, str]:
    """Serialise each top-level YAML section to one line; return an empty dict if parsing fails."""
    return {
        str(name): _serialise_section(section)
        for name, section in _parse_yaml(yaml_text).items()
    }


def _require_yaml() -> None:
    if yaml is None:
        raise ImportError("parameter files need the PyYAML package")


def _parse_yaml(yaml_text: str | None) -> dict:
    _require_yaml()
    try:
        return _as_dict(yaml.safe_load(yaml_text or ""))
    # PyYAML propagates built-in exceptions for values such as invalid dates.
    except (yaml.YAMLError, ValueError, LookupError, AttributeError, RecursionError):
        return {}


def _serialise_section(section: Any) -> str:
    try:
        return json.dumps(section)
    except (TypeError, ValueError):
        return repr(section)


def _as_dict(value: Any) -> dict:
    return value if isinstance(value, dict) else {}


def _as_int(value: Any) -> int | None:
    return value if type(value) is int and -(2**31) <= value < 2**31 else None


def _as_float(value: Any) -> float | None:
    try:
        return float(value) if type(value) in (int, float) else None
    except OverflowError:
        return None
