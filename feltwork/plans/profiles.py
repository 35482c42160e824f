"""Build and write the player profiles and other summary tables derived from the action log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feltwork.operators import profiles, quality, sketches
from feltwork.operators.sizing import unpacked_files
from feltwork.plans.ingest import refresh_history
from feltwork.sources import paths
from feltwork.sources.catalog import ACTION_LOG, BY_STAGE, STAGES_REACHED
from feltwork.sources.exports import export_parquet_tables
from feltwork.sources.tables import Table, new_label, write_table

# Exported tables, keyed by the names that downstream tools expect.
EXPORTS = {
    "historia": ACTION_LOG,
    "stages_reached": STAGES_REACHED,
    "by_stage": BY_STAGE,
}


def make_profile_label(version: str) -> str:
    """Return a new label for a profile write that records the source action log version."""
    return f"{version}~{new_label()}"


def get_source_log_version(profile: Table) -> str:
    """Return the action log version that ``profile`` was built from, or an empty string if unknown."""
    return ([None, *profile.labels()][-1] or "").rpartition("~")[0]


def build_stages_reached(actions: DataFrame, table_dir: str) -> DataFrame:
    """Overwrite ``stages_reached`` and return it."""
    profile_df = profiles.stages_reached(profiles.player_hand_facts(actions))
    return STAGES_REACHED.at(actions.sparkSession, table_dir).replace(profile_df).read()


def build_by_stage(
    actions: DataFrame, table_dir: str, label: str | None = None
) -> DataFrame:
    """Overwrite ``by_stage`` and return it."""
    return (
        BY_STAGE.at(actions.sparkSession, table_dir)
        .replace(profiles.by_stage(actions), label)
        .read()
    )


def publish_profiles(
    spark: SparkSession,
    table_dir: str,
    output_dir: str | None = None,
    log_copy: DataFrame | None = None,
) -> DataFrame:
    """Build both profiles from the action log in ``table_dir`` and return the shapes of all three tables.

    The profiles are written to ``output_dir``, which defaults to ``table_dir``. If given, ``log_copy`` is read instead
    of the stored log and must contain exactly its current rows.
    """
    log_table = ACTION_LOG.at(spark, table_dir)
    actions = log_table.read() if log_copy is None else log_copy
    label = None if output_dir else make_profile_label(log_table.version())
    return profiles.table_shapes(
        {
            ACTION_LOG.name: actions,
            STAGES_REACHED.name: build_stages_reached(actions, output_dir or table_dir),
            BY_STAGE.name: build_by_stage(actions, output_dir or table_dir, label),
        }
    )


def logs_to_profiles(
    spark: SparkSession,
    log_dir: str,
    table_dir: str,
    strict: bool = False,
    export_dir: str | None = None,
) -> DataFrame:
    """Sync the action log with ``log_dir``, write both profiles and return the shapes of all three tables.

    If ``export_dir`` is given, the tables are also exported there as plain Parquet.
    """
    refresh_history(spark, log_dir, table_dir, strict)
    shapes = publish_profiles(spark, table_dir)
    if export_dir:
        _export(spark, table_dir, export_dir)
    return shapes


def _export(
    spark: SparkSession, table_dir: str, export_dir: str, rebuild_profiles: bool = False
) -> dict[str, DataFrame]:
    def read_for_export(*names: str) -> dict[str, DataFrame]:
        return {
            paths.join(export_dir, f"{name}.parquet"): EXPORTS[name].read(
                spark, table_dir
            )
            for name in names
        }

    def build_profile_exports(log_copy: DataFrame) -> dict[str, DataFrame]:
        with unpacked_files(spark):
            publish_profiles(spark, table_dir, log_copy=log_copy)
        return read_for_export("stages_reached", "by_stage")

    if rebuild_profiles:
        return dict(
            zip(
                EXPORTS,
                export_parquet_tables(
                    spark, read_for_export("historia"), build_profile_exports
                ),
            )
        )
    return dict(zip(EXPORTS, export_parquet_tables(spark, read_for_export(*EXPORTS))))


def export_plain_tables(
    spark: SparkSession, table_dir: str, export_dir: str, rebuild_profiles: bool = False
) -> DataFrame:
    """Export the stored log and both profiles as plain ``NAME.parquet``, and return a summary of each exported column.

    With ``rebuild_profiles``, the stored profiles are first rebuilt from the exported log. The stored log merges its
    upserts on every read, so this merges them once, versus three times for ``publish_profiles`` followed by an export.
    """
    return quality.describe_columns(
        _export(spark, table_dir, export_dir, rebuild_profiles)
    )


def preview_profiles(
    spark: SparkSession, table_dir: str, n: int = 5
) -> dict[str, DataFrame]:
    """Return the first ``n`` rows of each stored profile, keyed by table name."""
    specs = (STAGES_REACHED, BY_STAGE)
    return {
        spec.name: profiles.preview_profile(spec.read(spark, table_dir), spec.key, n)
        for spec in specs
    }


def compact_action_log(actions: DataFrame, table_dir: str) -> DataFrame:
    """Overwrite ``daily_action_log`` with the deduplicated rows, partitioned by day, and return per-day statistics."""
    compacted = write_table(
        quality.compact_rows(actions),
        paths.join(table_dir, "daily_action_log"),
        ["day"],
    )
    return quality.compaction_report(actions, compacted)


def publish_active_players(actions: DataFrame, table_dir: str) -> DataFrame:
    """Overwrite ``daily_player_sketches`` and return approximate daily and weekly active player counts."""
    daily_sketches = write_table(
        sketches.daily_player_sketches(actions),
        paths.join(table_dir, "daily_player_sketches"),
    )
    return sketches.approx_active_players(daily_sketches)
