"""Save and load fitted transforms and models: parameters as JSON, lookup tables as Parquet, trees in MLlib format.

A fitted object is a dataclass whose fields are primitives, lists, named tuples, dicts, DataFrames, MLlib models
or other such dataclasses. Deserialization follows the declared field types and never executes code from the files.
"""

import dataclasses
import importlib
import json
import re
import typing
from collections.abc import Sequence
from functools import partial
from typing import Any, TypeVar

from pyspark.ml.util import MLWritable
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tabscore.session import run_concurrently
from tabscore.sources.files import read_text, write_text

Fitted = TypeVar("Fitted")
_MANIFEST_FILE = "model.json"
_ALLOWED_MODULE_PATTERN = re.compile(r"tabscore(\.[a-z]\w*)+")


def save_model(spark: SparkSession, model: Any, folder: str) -> None:
    """Save a fitted object to a new folder."""
    pending_writes = []

    def serialize(value: Any) -> Any:
        part_name = f"part-{len(pending_writes)}"
        if isinstance(value, DataFrame):
            pending_writes.append(partial(value.write.parquet, f"{folder}/{part_name}"))
            return {"part": part_name, "schema": value.schema.jsonValue()}
        if isinstance(value, MLWritable):
            pending_writes.append(partial(value.save, f"{folder}/{part_name}"))
            return {"part": part_name, "kind": type(value).__name__}
        return {
            field.name: getattr(value, field.name)
            for field in dataclasses.fields(value)
        }

    manifest = json.dumps(
        {"kind": type(model).__name__, "fields": model}, default=serialize, indent=1
    )
    run_concurrently(spark, *pending_writes)
    write_text(spark, f"{folder}/{_MANIFEST_FILE}", manifest)


def load_model(spark: SparkSession, model_type: type[Fitted], folder: str) -> Fitted:
    """Load a fitted object of ``model_type``, which may be a class or a union such as ``A | B``."""

    def deserialize(declared_type: Any, value: Any) -> Any:
        origin = typing.get_origin(declared_type)
        type_args = typing.get_args(declared_type)
        if declared_type is DataFrame:
            return spark.read.schema(StructType.fromJson(value["schema"])).parquet(
                f"{folder}/{value['part']}"
            )
        if dataclasses.is_dataclass(declared_type):
            field_types = typing.get_type_hints(declared_type)
            return declared_type(
                **{
                    name: deserialize(field_types[name], item)
                    for name, item in value.items()
                }
            )
        if hasattr(declared_type, "_fields"):
            return declared_type(*value)
        if origin is dict:
            return {
                type_args[0](key): deserialize(type_args[1], item)
                for key, item in value.items()
            }
        if origin is Sequence:
            return [deserialize(type_args[0], item) for item in value]
        if isinstance(value, dict) and "part" not in value:
            candidates = filter(dataclasses.is_dataclass, type_args)
            return deserialize(
                next(
                    cls
                    for cls in candidates
                    if value.keys() <= typing.get_type_hints(cls).keys()
                ),
                value,
            )
        if isinstance(value, dict):
            return _resolve_declared_class(value["kind"], declared_type).load(
                f"{folder}/{value['part']}"
            )
        return value

    manifest = json.loads(read_text(spark, f"{folder}/{_MANIFEST_FILE}"))
    return deserialize(
        _resolve_declared_class(manifest["kind"], model_type), manifest["fields"]
    )


def resolve_library_class(name: str) -> type:
    """Resolve a fully qualified class name from a saved file. Only this library's dataclasses are allowed."""
    module, _, class_name = name.rpartition(".")
    cls = (
        getattr(importlib.import_module(module), class_name, None)
        if _ALLOWED_MODULE_PATTERN.fullmatch(module)
        else None
    )
    if not dataclasses.is_dataclass(cls):
        raise ValueError(f"{name} is not one of this library's fitted classes")
    return cls


def _resolve_declared_class(name: str, declared_type: Any) -> type:
    allowed_classes = {
        cls.__name__: cls for cls in typing.get_args(declared_type) or [declared_type]
    }
    if name not in allowed_classes:
        raise ValueError(
            f"the saved model is a {name}, not a {' or '.join(allowed_classes)}"
        )
    return allowed_classes[name]
