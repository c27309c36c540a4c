"""Prepare standardized training and test tables for externally trained models."""

from functools import partial

from pyspark.sql import DataFrame

from riskloom.functions.vectors import vector_to_select_exprs, quote_identifier
from riskloom.layout import HEALTH, Layout
from riskloom.operators.lottery import SEED
from riskloom.operators.scaling import fit_scaler, standardize
from riskloom.operators.splits import TEST_FRACTION, stratified_split
from riskloom.session import run_concurrently
from riskloom.sources.bundles import save_scaler
from riskloom.sources.tables import write_table


def write_training_tables(
    df: DataFrame,
    key_col: str,
    output_dir: str,
    test_share: float = TEST_FRACTION,
    seed: int = SEED,
    layout: Layout = HEALTH,
) -> DataFrame:
    """Split labelled rows into ``train`` and ``test`` tables, write them and return their union.

    Both are standardized with a scaler fitted on the training set only and saved alongside them.
    """
    spark = df.sparkSession
    split_df = stratified_split(df, key_col, test_share, seed)
    scaler = fit_scaler(split_df.filter("role = 'train'"), layout.features)
    save_scaler(spark, scaler, output_dir)
    scaled_df = standardize(split_df, scaler).selectExpr(
        quote_identifier(key_col),
        "label",
        "role",
        *vector_to_select_exprs("features", layout.features),
    )
    write_tasks = [
        partial(
            write_table,
            scaled_df.filter(scaled_df.role == split_name),
            f"{output_dir}/{split_name}",
        )
        for split_name in ("train", "test")
    ]
    train_df, test_df = run_concurrently(spark, write_tasks)
    return train_df.union(test_df)
