"""Catalog of the tables in a data directory, with their schemas and upsert keys."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from feltwork import schemas
from feltwork.errors import TemplateError
from feltwork.sources import paths
from feltwork.sources.tables import Table


@dataclass(frozen=True)
class TableSpec:
    """Definition of a table stored under ``name`` in the data directory passed to a job."""

    name: str
    schema: StructType
    key: tuple[str, ...] = ()

    def at(self, spark: SparkSession, data_dir: str) -> Table:
        """Return a handle to this table in ``data_dir``. The table need not exist yet."""
        return Table(spark, paths.join(data_dir, self.name), self.schema, self.key)

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read this table from ``data_dir``."""
        return self.at(spark, data_dir).read()


HAND_LOGS = TableSpec("hand_logs", schemas.HAND_LOGS)
LOG_UPDATES = TableSpec("log_updates", schemas.LOG_UPDATES)
LOG_MANIFEST = TableSpec("log_manifest", schemas.LOG_MANIFEST, key=("path",))
REJECTED_HANDS = TableSpec("rejected_hands", schemas.REJECTED_HANDS, key=("path",))
ACTION_LOG = TableSpec("action_log", schemas.ACTION_LOG, key=("hand_id",))
SOURCED_LOG = TableSpec("sourced_log", schemas.SOURCED_LOG, key=("path",))

STAGES_REACHED = TableSpec(
    "stages_reached", schemas.STAGES_REACHED, key=("player", "max_stage", "seat")
)
BY_STAGE = TableSpec("by_stage", schemas.BY_STAGE, key=("player", "seat", "stage"))

SCREENSHOTS = TableSpec("screenshots", schemas.SCREENSHOTS)
MODEL_REPLIES = TableSpec("model_replies", schemas.MODEL_REPLIES)
ADVICE_REQUESTS = TableSpec("advice_requests", schemas.ADVICE_REQUESTS)
PROMPT_TEMPLATES = TableSpec("prompt_templates", schemas.PROMPT_TEMPLATES)

CAPTURE_STREAMS = TableSpec("capture_streams", schemas.CAPTURE_STREAMS)
FRAME_DETECTIONS = TableSpec("frame_detections", schemas.FRAME_DETECTIONS)
SCREEN_FRAMES = TableSpec("screen_frames", schemas.SCREEN_FRAMES)
TABLE_BOXES = TableSpec("table_boxes", schemas.TABLE_BOXES)


def read_template(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return the text of the named template from the ``prompt_templates`` table in ``data_dir``."""
    row = (
        PROMPT_TEMPLATES.read(spark, data_dir)
        .filter(col("template_name") == name)
        .first()
    )
    if row is None:
        raise TemplateError(f"{data_dir} has no prompt template named {name}")
    return row.template
