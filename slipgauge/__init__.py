"""Schedule-risk analytics for portfolios of construction projects, on Apache Spark."""

from slipgauge.session import get_session
from slipgauge.sources.portfolio import Portfolio
from slipgauge.sources.warehouse import Warehouse

__all__ = ["Portfolio", "Warehouse", "get_session"]
