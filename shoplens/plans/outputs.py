"""Output folder resolution, which ensures that a rerun only overwrites the job's own output."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import SparkSession

from shoplens.sources import filesystem
from shoplens.sources.scratch import create_scratch_folder


def resolve_output_folder(
    spark: SparkSession, source_dir: str, output_dir: str | None, purpose: str
) -> str:
    """Validate and return ``output_dir``, or create a scratch folder if it is None.

    The folder must not contain the input, and must be new, empty or contain the marker file from an
    earlier run with the same ``purpose``.
    """
    if output_dir is None:
        return create_scratch_folder(spark, purpose)
    filesystem.validate_output_path(spark, source_dir, output_dir)
    entries = filesystem.list_entry_names(spark, output_dir)
    marker_file = f"_shoplens-{purpose}"
    if not entries:
        filesystem.write_text(spark, filesystem.join_path(output_dir, marker_file), "")
    elif marker_file not in entries:
        raise ValueError(
            f"The output folder {output_dir} holds other data; choose a new or empty one"
        )
    return str(output_dir)


def validate_output_names(
    kind: str, names: Sequence[str], valid_names: Collection[str]
) -> None:
    """Raise ``ValueError`` if ``names`` is empty or contains a name not in ``valid_names``."""
    unknown_names = [name for name in names if name not in valid_names]
    if unknown_names or not names:
        raise ValueError(
            f"Unknown {kind} {', '.join(unknown_names)}; choose from {', '.join(valid_names)}"
        )
