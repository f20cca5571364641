"""Per-session tracking of committed warehouse folders and commit listeners."""

import logging
from collections import defaultdict
from collections.abc import Callable
from dataclasses import dataclass, field
from weakref import WeakKeyDictionary

from pyspark.sql import SparkSession

log = logging.getLogger(__name__)


@dataclass
class SessionState:
    """This session's committed folders, their versions and commit listeners, by warehouse root."""

    written: dict[str, dict[str, int]] = field(
        default_factory=lambda: defaultdict(dict)
    )
    followers: dict[str, Callable[[], None]] = field(default_factory=dict)

    def committed(self, root: str, version: int, folders: list[str]) -> None:
        """Record a commit and notify its listener. A listener error does not fail the commit."""
        self.written[root].update(dict.fromkeys(folders, version))
        if listener := self.followers.get(root):
            try:
                listener()
            except Exception:
                log.exception("The views of %s still show an earlier version", root)


_SESSION_STATES: WeakKeyDictionary[SparkSession, SessionState] = WeakKeyDictionary()


def get_session_state(spark: SparkSession) -> SessionState:
    return _SESSION_STATES.setdefault(spark, SessionState())
