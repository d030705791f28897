"""Near-duplicate detection using exact Jaccard similarity of word shingles."""

from lotmill.llm.similarity.classes import drop_near_duplicates, link_documents
from lotmill.llm.similarity.settings import JoinSettings

__all__ = ["JoinSettings", "drop_near_duplicates", "link_documents"]
