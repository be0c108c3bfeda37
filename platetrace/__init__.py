"""Cloned-plate detection and traffic analytics for road camera logs, on PySpark."""

from platetrace.intervals import Interval
from platetrace.session import build_session
from platetrace.settings import DetectionRule
from platetrace.sources.dataset import Dataset

__all__ = ["Dataset", "DetectionRule", "Interval", "build_session"]
