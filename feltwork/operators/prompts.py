"""Build prompts and chat requests as DataFrame columns."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    base64,
    col,
    concat,
    concat_ws,
    lit,
    nullif,
    replace,
    struct,
    to_json,
    when,
)

from feltwork.errors import TemplateError

DEFAULT_MODEL_NAME = "gpt-4o"
DEFAULT_MEDIA_TYPE = "image/png"

_PLACEHOLDER_PATTERN = re.compile(r"\{([A-Za-z_][A-Za-z0-9_]*)\}")


def filter_png(screenshots: DataFrame) -> DataFrame:
    """Return the screenshots whose ``path`` ends in ``.png`` (case-sensitive)."""
    return screenshots.filter(col("path").endswith(".png"))


def with_image_data_url(
    images: DataFrame, media_type: str = DEFAULT_MEDIA_TYPE
) -> DataFrame:
    """Add ``data_url``, with ``content`` encoded as base64 without line breaks."""
    encoded = replace(base64("content"), lit("\r\n"), lit(""))
    return images.withColumn(
        "data_url", concat(lit(f"data:{media_type};base64,"), encoded)
    )


def render_prompt(df: DataFrame, template: str) -> DataFrame:
    """Add ``prompt`` by replacing each ``{name}`` in ``template`` with the column of that name, in a single pass.

    If any value is null, the prompt is null and ``missing`` lists those placeholders. All other text is literal.
    """
    tokens = _PLACEHOLDER_PATTERN.split(template)
    placeholders = sorted(set(tokens[1::2]))
    unknown_placeholders = [name for name in placeholders if name not in df.columns]
    if unknown_placeholders:
        raise TemplateError(
            f"the input has no column for the slots {', '.join(unknown_placeholders)}"
        )
    parts = (
        col(token).cast("string") if i % 2 else lit(token)
        for i, token in enumerate(tokens)
    )
    missing = concat_ws(",", *(when(col(name).isNull(), name) for name in placeholders))
    return df.withColumns(
        {"prompt": concat(*parts), "missing": nullif(missing, lit(""))}
    )


def _content_part(part_type: str, text: Column, image_url: Column) -> Column:
    return struct(
        lit(part_type).alias("type"), text.alias("text"), image_url.alias("image_url")
    )


def build_chat_request(
    df: DataFrame, model_name: str = DEFAULT_MODEL_NAME
) -> DataFrame:
    """Add ``request``: a JSON body with one user message containing ``prompt``, then ``data_url`` if that column exists.

    The request is null if the prompt is null.
    """
    parts = [
        _content_part("text", col("prompt"), lit(None).cast("struct<url: string>"))
    ]
    if "data_url" in df.columns:
        parts.append(
            _content_part(
                "image_url",
                lit(None).cast("string"),
                struct(col("data_url").alias("url")),
            )
        )
    message = struct(lit("user").alias("role"), array(*parts).alias("content"))
    body = struct(lit(model_name).alias("model"), array(message).alias("messages"))
    request = to_json(body, {"ignoreNullFields": "true"})
    return df.withColumn("request", when(col("prompt").isNotNull(), request))
