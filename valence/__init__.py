"""Analytics on large directed networks whose edges are marked friend or foe."""

from valence.graph import SignedGraph
from valence.session import create_session

__all__ = ["SignedGraph", "create_session"]
