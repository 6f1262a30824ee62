"""Storage configuration for a deployment, loaded from a TOML file.

See ``examples/deployment.toml`` for all settings.
"""

import os
import tomllib
from dataclasses import dataclass
from pathlib import Path
from typing import Any

from pyspark.sql import SparkSession

from epimart.datasets import DATASETS
from epimart.plans.legacy import LegacyStagingArea
from epimart.plans.staging import GrowingStagingArea, StagingArea
from epimart.sources.catalog import CatalogDatabase
from epimart.sources.compression import FAST_CODEC
from epimart.sources.database import Database, Table
from epimart.sources.documents import COMPRESSED_JSON_OPTIONS, DocumentStore
from epimart.sources.jdbc import JdbcDatabase
from epimart.sources.landing import LandingArea, ManifestEntry

_DATABASE_SECTIONS = (
    "staging",
    "legacy_staging",
    "deliveries",
    "corrections",
    "reporting",
)


class DeploymentError(ValueError):
    """Raised when the deployment configuration is unreadable, incomplete or inconsistent."""


@dataclass(frozen=True, repr=False)
class Deployment:
    """Provides access to the configured data stores. A job requires only the sections it uses."""

    spark: SparkSession
    settings: dict[str, Any]

    def __post_init__(self) -> None:
        sections = [
            self.settings[name] for name in _DATABASE_SECTIONS if name in self.settings
        ]
        databases = {
            (s.get("url_variable"), s.get("database", "").lower()) for s in sections
        }
        if len(databases) < len(sections):
            raise DeploymentError(
                "a staging area needs a database of its own, since it empties it"
            )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Deployment":
        """Load the settings from a local TOML file."""
        try:
            return cls(spark, tomllib.loads(Path(path).read_text(encoding="utf-8")))
        except (OSError, tomllib.TOMLDecodeError) as error:
            raise DeploymentError(f"can't be read: {error}") from error

    def landing_area(self) -> LandingArea:
        """Return the landing area that source datasets are copied to."""
        folder = self._setting("landing", "folder")
        settings = self.settings["landing"]
        return LandingArea(self.spark, folder, settings.get("compression", FAST_CODEC))

    def manifest(self) -> list[ManifestEntry]:
        """Return the manifest entries for the source datasets, in their expected order."""
        return [
            ManifestEntry(**entry) for entry in self._setting("landing", "manifest")
        ]

    def landed_paths(self) -> dict[str, str]:
        """Return the path to each report dataset's landed CSV files."""
        return {
            dataset.name: self.landing_area().path(dataset.name) for dataset in DATASETS
        }

    def multiline_datasets(self) -> set[str]:
        """Return the names of datasets whose CSV fields may span multiple lines."""
        return {entry.dataset for entry in self.manifest() if entry.multiline}

    def document_store(self) -> DocumentStore | None:
        """Return the document store a refresh writes reports to, or None to skip that step."""
        if "documents" not in self.settings:
            return None
        settings = self.settings["documents"]
        source = settings.get("source", "json")
        base_options = settings.get("options", {}) | _resolve_secrets(settings)
        if source == "json":
            base_options = COMPRESSED_JSON_OPTIONS | base_options

        def build_options(name: str) -> dict[str, str]:
            overrides = settings.get("collections", {}).get(name, {})
            if "folder" in settings:
                return (
                    base_options | {"path": f"{settings['folder']}/{name}"} | overrides
                )
            if not overrides:
                raise DeploymentError(
                    f"[documents] needs a folder, or options for '{name}'"
                )
            return base_options | overrides

        options_by_collection = {
            dataset.name: build_options(dataset.name) for dataset in DATASETS
        }
        return DocumentStore(
            self.spark, source, lambda name: options_by_collection[name]
        )

    def staging_area(self, legacy: bool = False) -> StagingArea:
        """Return the full-refresh staging area, or its narrow-typed variant if ``legacy``."""
        if legacy:
            return LegacyStagingArea(self.database("legacy_staging"))
        return StagingArea(self.database("staging"))

    def delivery_area(self) -> GrowingStagingArea:
        """Return the staging area that deliveries and streamed lines are appended to."""
        return GrowingStagingArea(self.catalog_database("deliveries"))

    def mart_name(self) -> str:
        """Return the published mart's table name in the reporting database."""
        return self.settings.get("reporting", {}).get("mart", "country_mart")

    def mart(self, legacy: bool = False) -> Table:
        """Return the target table of a full refresh. A legacy refresh uses a separate table."""
        return self.database("reporting").table(
            self.mart_name() + ("_legacy" if legacy else "")
        )

    def database(self, section: str) -> Database:
        """Return a JDBC database if the section configures a URL, otherwise a catalog database."""
        name = self._setting(section, "database")
        settings = self.settings[section]
        if "url_variable" not in settings:
            return CatalogDatabase(self.spark, name, settings.get("location"))
        tuning = {
            k: settings[k]
            for k in ("connections", "split_by", "text_type")
            if k in settings
        }
        url = _require_env_var(settings["url_variable"])
        return JdbcDatabase(self.spark, url, name, _resolve_secrets(settings), **tuning)

    def catalog_database(self, section: str) -> CatalogDatabase:
        """Return the section's catalog database, required by jobs that update tables in place."""
        database = self.database(section)
        if not isinstance(database, CatalogDatabase):
            raise DeploymentError(
                f"this job needs [{section}] to be a catalog database"
            )
        return database

    def _setting(self, section: str, key: str) -> Any:
        if key not in self.settings.get(section, {}):
            raise DeploymentError(f"this job needs '{key}' in section [{section}]")
        return self.settings[section][key]


def _resolve_secrets(settings: dict[str, Any]) -> dict[str, str]:
    env_vars = settings.get("option_variables", {})
    return {option: _require_env_var(env_var) for option, env_var in env_vars.items()}


def _require_env_var(name: str) -> str:
    if name not in os.environ:
        raise DeploymentError(f"environment variable {name} is not set")
    return os.environ[name]
