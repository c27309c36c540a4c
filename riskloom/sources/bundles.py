"""Save and load model bundles as portable JSON, text and Parquet files.

A bundle consists of ``feature_names.txt``, ``scaler.json``, ``model.json``, ``report.json`` and,
for tree models, a ``trees.parquet`` directory; other MLlib classifiers are stored in ``mllib``.
Each save creates a version subdirectory (``v1``, ``v2`` and so on). A catalog stores multiple
bundles in the ``model_bundles`` and ``model_trees`` tables.
"""

import io
import json
import re
from collections.abc import Callable, Sequence
from dataclasses import asdict

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col

from riskloom import storage
from riskloom.models.bundle import Bundle, Model
from riskloom.models.linear import LOGISTIC_KIND, SVM_KIND, LinearModel
from riskloom.models.mllib import MLLIB_KIND, MllibModel
from riskloom.models.scaler import Scaler
from riskloom.models.trees import (
    BOOSTED,
    FOREST,
    TreeEnsemble,
    validate_stored_model_size,
)
from riskloom.operators.bundle_settings import resolve_defaults
from riskloom.sources.tables import SCHEMAS, read_table

MAX_LOADED_BUNDLES = 1_000

# Limits how many trees are unpacked in memory on save, and lets tasks load the files in parallel.
_TREES_PER_FILE = 8


def save_scaler(spark: SparkSession, scaler: Scaler, output_dir: str) -> None:
    """Write a scaler and its feature order, overwriting any existing files."""
    storage.write_file(
        spark, f"{output_dir}/feature_names.txt", "\n".join(scaler.features) + "\n"
    )
    storage.write_file(
        spark, f"{output_dir}/scaler.json", json.dumps(asdict(scaler), indent=2)
    )


def _save_model(spark: SparkSession, model: Model, output_dir: str) -> dict:
    """Write any tree or MLlib artifacts and return the remaining fields for ``model.json``."""
    if isinstance(model, LinearModel):
        return asdict(model)
    if isinstance(model, MllibModel):
        model.save(f"{output_dir}/mllib")
        return {"kind": model.kind}
    for part, table in enumerate(model.to_tables(_TREES_PER_FILE)):
        path = f"{output_dir}/trees.parquet/part-{part:05}.parquet"
        buffer = io.BytesIO()
        pq.write_table(table, buffer)
        storage.write_file(spark, path, buffer.getvalue())
    return {"kind": model.kind, "intercept": model.intercept}


def _list_versions(spark: SparkSession, bundle_dir: str) -> list[int]:
    names = storage.list_folder(spark, bundle_dir)
    return [int(name[1:]) for name in names if re.fullmatch("v[1-9][0-9]*", name)]


def get_current_version_path(spark: SparkSession, bundle_dir: str) -> str:
    """Return the path of the latest complete version, or ``bundle_dir`` if there is none."""
    paths = (
        f"{bundle_dir}/v{version}"
        for version in sorted(_list_versions(spark, bundle_dir), reverse=True)
    )
    return next(
        (path for path in paths if storage.exists(spark, f"{path}/model.json")),
        bundle_dir,
    )


def save_bundle(spark: SparkSession, bundle: Bundle, bundle_dir: str) -> None:
    """Write a bundle as the next version in ``bundle_dir``. Concurrent writers are not supported.

    A version is committed by its ``model.json``, which is written last and atomically. During a
    save, or after an interrupted one, the previous version is loaded. Older versions are retained
    for rollback.
    """
    version_dir = (
        f"{bundle_dir}/v{max(_list_versions(spark, bundle_dir), default=0) + 1}"
    )
    save_scaler(spark, bundle.scaler, version_dir)
    storage.write_file(
        spark, f"{version_dir}/report.json", json.dumps(bundle.report(), indent=2)
    )
    model_metadata = _save_model(spark, bundle.model, version_dir)
    storage.write_file_atomically(
        spark, f"{version_dir}/model.json", json.dumps(model_metadata, indent=2)
    )


def _load_model(bundle_row: Row, read_trees: Callable[[str], DataFrame]) -> Model:
    if bundle_row.model_kind in (LOGISTIC_KIND, SVM_KIND):
        if len(bundle_row.coefficients or ()) != len(bundle_row.features):
            raise ValueError(
                f"Bundle {bundle_row.bundle_name} needs one coefficient for each feature"
            )
        return LinearModel(
            bundle_row.model_kind, tuple(bundle_row.coefficients), bundle_row.intercept
        )
    if bundle_row.model_kind in (FOREST, BOOSTED):
        trees = read_trees(bundle_row.bundle_name)
        return TreeEnsemble.from_stored(
            bundle_row.model_kind, trees, bundle_row.intercept
        )
    raise ValueError(
        f"Bundle {bundle_row.bundle_name} has no complete model of a known kind"
    )


def _build_bundle(bundle_row: Row, model: Model) -> Bundle:
    scaler = Scaler(
        tuple(bundle_row.features),
        tuple(bundle_row.scaler_mean),
        tuple(bundle_row.scaler_scale),
    )
    return Bundle(
        bundle_row.bundle_name, scaler, model, bundle_row.threshold, bundle_row.info
    )


def load_bundle(spark: SparkSession, bundle_dir: str) -> Bundle:
    """Load a bundle's current version, named after its directory. Scaler and report are optional."""
    bundle_name = bundle_dir.rstrip("/").rpartition("/")[2]
    bundle_dir = get_current_version_path(spark, bundle_dir.rstrip("/"))

    def read_optional_file(filename: str) -> str | None:
        path = f"{bundle_dir}/{filename}"
        return storage.read_text(spark, path) if storage.exists(spark, path) else None

    # Convert the files to a catalog row so they get the same defaults as catalog bundles.
    catalog_df = spark.sql(
        """
        SELECT :name AS bundle_name, :names AS feature_names, string(:report) AS info,
            model.kind AS model_kind, model.intercept, model.coefficients,
            scaler.mean AS scaler_mean, scaler.scale AS scaler_scale
        FROM (SELECT
            from_json(:model, 'kind string, intercept double, coefficients array<double>') AS model,
            from_json(string(:scaler), 'mean array<double>, scale array<double>',
                map('mode', 'FAILFAST')) AS scaler)
        """,
        args={
            "name": bundle_name,
            "names": storage.read_text(spark, f"{bundle_dir}/feature_names.txt"),
            "model": storage.read_text(spark, f"{bundle_dir}/model.json"),
            "scaler": read_optional_file("scaler.json"),
            "report": read_optional_file("report.json"),
        },
    )
    bundle_row = resolve_defaults(catalog_df).first()
    if bundle_row.model_kind == MLLIB_KIND:
        return _build_bundle(bundle_row, MllibModel.load(f"{bundle_dir}/mllib"))
    reader = spark.read.schema(SCHEMAS["model_trees"])
    return _build_bundle(
        bundle_row,
        _load_model(
            bundle_row, lambda _: reader.parquet(f"{bundle_dir}/trees.parquet")
        ),
    )


def load_catalog_bundles(
    spark: SparkSession, catalog_dir: str, names: Sequence[str] | None = None
) -> list[Bundle]:
    """Load the named catalog bundles in the requested order, or all bundles sorted by name.

    Their combined node count must not exceed the limit for a single model.
    """
    catalog_df = read_table(spark, catalog_dir, "model_bundles")
    if names is not None:
        catalog_df = catalog_df.filter(col("bundle_name").isin(*names))
    rows_by_name = {
        row.bundle_name: row
        for row in resolve_defaults(catalog_df).take(MAX_LOADED_BUNDLES + 1)
    }
    if len(rows_by_name) > MAX_LOADED_BUNDLES:
        raise ValueError(f"Name at most {MAX_LOADED_BUNDLES} bundles to load at once")
    if missing_names := set(names or ()) - set(rows_by_name):
        raise LookupError(
            f"No bundle {', '.join(sorted(missing_names))} in {catalog_dir}"
        )

    def read_trees(*bundle_names: str) -> DataFrame:
        return read_table(spark, catalog_dir, "model_trees").filter(
            col("bundle_name").isin(*bundle_names)
        )

    tree_bundle_names = [
        name
        for name, row in rows_by_name.items()
        if row.model_kind in (FOREST, BOOSTED)
    ]
    if len(tree_bundle_names) > 1:
        validate_stored_model_size(read_trees(*tree_bundle_names))
    selected_rows = [rows_by_name[name] for name in names or sorted(rows_by_name)]
    return [_build_bundle(row, _load_model(row, read_trees)) for row in selected_rows]


def load_catalog_bundle(spark: SparkSession, catalog_dir: str, name: str) -> Bundle:
    """Load a single catalog bundle by name."""
    return load_catalog_bundles(spark, catalog_dir, [name])[0]
