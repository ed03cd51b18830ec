"""Detect and rank changes in daily repository snapshots using Spark."""

from changescope.plans.model import ChangeModel
from changescope.session import build_session
from changescope.settings import Settings
from changescope.sources.inputs import Sources
from changescope.sources.warehouse import Warehouse

__all__ = ["ChangeModel", "Settings", "Sources", "Warehouse", "build_session"]
