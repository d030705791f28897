"""Prepare, validate, analyse and price used-car listings on Apache Spark."""

from lotmill.config import ForestSettings, Settings
from lotmill.session import build_session
from lotmill.sources.warehouse import Warehouse

__all__ = ["ForestSettings", "Settings", "Warehouse", "build_session"]
