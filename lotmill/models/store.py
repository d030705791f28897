"""Save price models and load them in other jobs."""

from pyspark.sql import SparkSession

from lotmill.models.forest import ForestModel
from lotmill.models.linear import LinearModel
from lotmill.sources.files import Location
from lotmill.sources.tables import MODEL_TERMS, read_parquet, table_location
from lotmill.sources.warehouse import Warehouse

PriceModel = LinearModel | ForestModel

BEST_MODEL = "best_model"

_MODEL_CLASSES = {model_cls.name: model_cls for model_cls in (LinearModel, ForestModel)}


def manifest_location(model_dir: Location) -> Location:
    """Return the location of the manifest that describes the model in `model_dir`."""
    return model_dir / "manifest.json"


def save_model(model: PriceModel, model_dir: Location) -> None:
    """Save a model with its name and feature order. Readers load the previous model until the manifest is written.

    Saves alternate between two slots, so a directory never holds more than two forests.
    """
    manifest = manifest_location(model_dir)
    slot = "b" if manifest.exists() and manifest.read_json().get("slot") == "a" else "a"
    parameters = model.save(model_dir, slot)
    manifest.write_json(
        {
            "name": model.name,
            "features": model.features,
            "slot": slot,
            "parameters": parameters,
        }
    )


def load_model(model_dir: Location) -> PriceModel:
    """Load the latest model saved in `model_dir`. Raise `MissingInputError` if there is none."""
    manifest = manifest_location(model_dir).require("saved model").read_json()
    return _MODEL_CLASSES[manifest["name"]].load(
        model_dir, manifest["features"], manifest["parameters"]
    )


def read_saved_model(
    spark: SparkSession, data_dir: str, trained_in: str | None = None
) -> PriceModel:
    """Load the scoring model from the `trained_in` warehouse if given, otherwise from the table of linear terms."""
    if trained_in is not None:
        return load_model(Warehouse(spark, trained_in).model(BEST_MODEL))
    return LinearModel.from_terms(
        read_parquet(table_location(spark, data_dir, MODEL_TERMS), "saved model")
    )
