"""A sales CRM data mart on Spark that turns raw feeds into typed views, reports and exports."""

from dealmart.session import build_session
from dealmart.sources.feeds import Feeds
from dealmart.sources.store import Store

__all__ = ["Feeds", "Store", "build_session"]
