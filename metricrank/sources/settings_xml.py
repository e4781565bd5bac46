"""Read and write XML training settings stored in a file or a table."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import replace
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from metricrank.settings import InvalidSettings, Settings
from metricrank.sources.files import HadoopFiles

# Maps each XML tag to the name and type of its setting.
XML_ELEMENTS = {
    "margin": ("margin", float),
    "negNum": ("n_candidates", int),
    "l": ("max_sq_norm", float),
    "rank": ("rank", int),
    "eta": ("step_size", float),
    "drop": ("drop_rate", float),
}

_NUMBER_PATTERNS = {
    int: re.compile(r"[+-]?[0-9]{1,1000}"),
    float: re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"),
}
_ARROW_TYPES = {int: pa.int32(), float: pa.float64()}
_VALIDATED_CONFIG_SCHEMA = pa.schema(
    [
        ("config_id", pa.int64()),
        ("problem", pa.string()),
        *(
            (name, _ARROW_TYPES[value_type])
            for name, value_type in XML_ELEMENTS.values()
        ),
    ]
)


def parse_settings(body: str | bytes, defaults: Settings = Settings()) -> Settings:
    """Parse an XML document and return ``defaults`` overridden with its values.

    Each setting may appear at any depth, but only once. Unknown elements are ignored.
    """
    try:
        root = ElementTree.fromstring(body)
    except (ElementTree.ParseError, ValueError, LookupError) as error:
        raise InvalidSettings(f"not well-formed XML: {error}") from error
    overrides = {}
    for element in root.iter():
        tag = element.tag.rpartition("}")[2]
        if tag not in XML_ELEMENTS:
            continue
        name, value_type = XML_ELEMENTS[tag]
        text = "".join(element.itertext()).strip()
        if name in overrides:
            raise InvalidSettings(f"<{tag}> is given twice")
        if not _NUMBER_PATTERNS[value_type].fullmatch(text):
            raise InvalidSettings(
                f"<{tag}> must hold a plain {value_type.__name__}, not {text!r}"
            )
        overrides[name] = value_type(text)
    return replace(defaults, **overrides)


def read_settings(
    spark: SparkSession, path: str, defaults: Settings = Settings()
) -> Settings:
    """Read settings from an XML file. Raises ``InvalidSettings`` if it is missing or invalid."""
    fs = HadoopFiles(spark, path)
    if not fs.exists(path):
        raise InvalidSettings(f"there is no settings file at {path}")
    return parse_settings(fs.read(path), defaults)


def write_settings(spark: SparkSession, path: str, settings: Settings) -> None:
    """Write settings to a new XML file in the format that ``read_settings`` expects."""
    root = ElementTree.Element("config")
    for tag, (name, _) in XML_ELEMENTS.items():
        ElementTree.SubElement(root, tag).text = str(getattr(settings, name))
    ElementTree.indent(root)
    HadoopFiles(spark, path).create(path, ElementTree.tostring(root))


def validate_configs(configs: DataFrame, defaults: Settings = Settings()) -> DataFrame:
    """Parse and validate ``(config_id, body)`` rows, returning one column per setting.

    Invalid configs have null settings and an error message in ``problem``.
    """

    def validate_row(config_id: int, body: str | None) -> dict:
        try:
            return {
                "config_id": config_id,
                **vars(parse_settings(body or "", defaults)),
            }
        except InvalidSettings as error:
            return {"config_id": config_id, "problem": str(error)}

    def validate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pylist(
                [validate_row(**row) for row in batch.to_pylist()],
                _VALIDATED_CONFIG_SCHEMA,
            )

    raw_configs = configs.select("config_id", "body")
    return raw_configs.mapInArrow(
        validate_batches, from_arrow_schema(_VALIDATED_CONFIG_SCHEMA)
    )
