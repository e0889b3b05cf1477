"""Shared inputs of the retail and enrollment jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from normsmith.fds import FDSpec
from normsmith.operators.atomic import normalize_1nf
from normsmith.operators.decompose import Decomposition, decompose
from normsmith.operators.specs import load_spec
from normsmith.sources import tables as src

# Spec numbers of the intended dependency sets in the spec table.
RETAIL_SPEC = 1
ENROLLMENT_SPEC = 8
# Multi-valued columns split into rows before checks and decompositions.
RETAIL_SPLIT = ("country",)
ENROLLMENT_SPLIT = ("course",)


def columns_by_dataset(spark: SparkSession, base_dir: str) -> dict[str, list[str]]:
    """Column names of each flat table, read from the Parquet footers only."""
    return {
        "invoice_lines": src.invoice_lines(spark, base_dir).columns,
        "enrollments": src.enrollments(spark, base_dir).columns,
    }


def spec(spark: SparkSession, base_dir: str, spec_id: int) -> tuple[str, FDSpec]:
    """A checked spec; raises before any data job if it cannot drive a split."""
    return load_spec(src.fd_specs(spark, base_dir), spec_id, columns_by_dataset(spark, base_dir))


def dataset_table(spark: SparkSession, base_dir: str, dataset: str) -> DataFrame:
    return src.read_table(spark, base_dir, dataset)


def split_columns_of(dataset: str) -> tuple[str, ...]:
    return {"invoice_lines": RETAIL_SPLIT, "enrollments": ENROLLMENT_SPLIT}.get(dataset, ())


def split_table(spark: SparkSession, base_dir: str, dataset: str) -> DataFrame:
    """The dataset in first normal form: its multi-valued column split into
    one trimmed token per row (empty tokens kept, a null one row)."""
    return normalize_1nf(dataset_table(spark, base_dir, dataset), list(split_columns_of(dataset)))


def fragments(spark: SparkSession, base_dir: str, spec_id: int = RETAIL_SPEC,
              form: str = "bcnf") -> Decomposition:
    dataset, fd_spec = spec(spark, base_dir, spec_id)
    return decompose(dataset_table(spark, base_dir, dataset), fd_spec.fds, form,
                     split_columns=split_columns_of(dataset))
