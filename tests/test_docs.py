"""Check that the documentation lists every query and streaming job."""

from pathlib import Path

from clickdex.plans.catalog import discover_queries
from clickdex.streaming.catalog import JOBS

ROOT = Path(__file__).parent.parent


def test_every_query_is_listed_with_its_description():
    query_docs = (ROOT / "docs" / "queries.md").read_text("utf-8")
    for name, query in discover_queries().items():
        assert f"`{name}`" in query_docs
        assert query.__doc__.splitlines()[0] in query_docs


def test_every_streaming_job_is_listed():
    readme = (ROOT / "README.md").read_text("utf-8")
    for name, (job, _) in JOBS.items():
        assert f"`{name}`" in readme
        assert job.__name__ in readme
