"""Save and load fitted models so that they can be reused on later batches of a corpus.

A model is stored as a folder on any Spark-compatible file system. Its arrays and tables are files,
described by the ``model.json`` manifest, which is written last. Loading executes no code from the folder.
"""

from __future__ import annotations

import io
import json
import uuid
from dataclasses import fields

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from panelkit.errors import DataError
from panelkit.llm.boosted_trees import Forest
from panelkit.llm.label_model import LabelModel
from panelkit.llm.language_model import LanguageModel
from panelkit.llm.maxent import Softmaxes
from panelkit.llm.toxicity import ToxicityModel
from panelkit.llm.voters import Voters
from panelkit.sources.filesystem import Folder

Model = Forest | ToxicityModel | LanguageModel

# Weights are only valid for the statistics, voters and hashes they were fitted with. Bump this when those change.
FORMAT_VERSION = 1
_MANIFEST_FILE = "model.json"
_MODEL_CLASSES = {
    cls.__name__: cls
    for cls in (Forest, ToxicityModel, Voters, LabelModel, LanguageModel, Softmaxes)
}


def save(spark: SparkSession, model: Model, folder: str) -> None:
    """Save a ``quality``, ``toxicity`` or ``language_model`` model. An existing model is never overwritten."""
    model_dir = Folder(spark, folder)
    attempt_id = uuid.uuid4().hex
    arrays = {}
    if model_dir.has(_MANIFEST_FILE):
        raise FileExistsError(f"{model_dir.path} already holds a model")

    def serialize(obj: object) -> tuple[str, object]:
        match obj:
            case np.ndarray():
                arrays[name := str(len(arrays))] = obj
                return "array", name
            case DataFrame():
                obj.write.parquet(f"{model_dir.path}/{(name := uuid.uuid4().hex)}")
                return "frame", name
            case pa.Table():
                return "table", {
                    name: serialize(obj[name].to_numpy()) for name in obj.column_names
                }
            case dict():
                return "dict", list(map(serialize, obj.items()))
            case tuple():
                return "tuple", list(map(serialize, obj))
            case bytes():
                return "bytes", obj.hex()
            case None | int() | float() | str():
                return "plain", obj
        return type(obj).__name__, {
            field.name: serialize(getattr(obj, field.name)) for field in fields(obj)
        }

    manifest = {
        "format": FORMAT_VERSION,
        "arrays": f"{attempt_id}.npz",
        "model": serialize(model),
    }
    buffer = io.BytesIO()
    np.savez_compressed(buffer, **arrays)
    model_dir.write_new(manifest["arrays"], buffer.getvalue())
    model_dir.write_new(_MANIFEST_FILE, json.dumps(manifest))


def load(spark: SparkSession, folder: str) -> Model:
    """Load a model written by ``save``. A language model continues to read its token counts lazily from the folder."""
    model_dir = Folder(spark, folder)
    if not model_dir.has(_MANIFEST_FILE):
        raise DataError(f"{model_dir.path} holds no finished model")
    manifest = json.loads(model_dir.read_text(_MANIFEST_FILE))
    if manifest["format"] != FORMAT_VERSION:
        raise DataError(
            f"The model in {model_dir.path} is of format {manifest['format']}, not {FORMAT_VERSION}; fit it again"
        )
    arrays = np.load(
        io.BytesIO(model_dir.read_bytes(manifest["arrays"])), allow_pickle=False
    )

    def deserialize(serialized: list) -> object:
        match serialized:
            case "array", name:
                return arrays[name]
            case "frame", name:
                return spark.read.parquet(f"{model_dir.path}/{name}")
            case "table", columns:
                return pa.table(
                    {name: deserialize(column) for name, column in columns.items()}
                )
            case "dict", items:
                return dict(map(deserialize, items))
            case "tuple", items:
                return tuple(map(deserialize, items))
            case "bytes", hex_string:
                return bytes.fromhex(hex_string)
            case "plain", value:
                return value
        class_name, field_values = serialized
        return _MODEL_CLASSES[class_name](
            **{
                name: deserialize(field_value)
                for name, field_value in field_values.items()
            }
        )

    return deserialize(manifest["model"])
