"""``python -m threadmood.llm JOB``: run one corpus operator on a folder of tables."""

from threadmood.cli import main
from threadmood.llm import queries

JOBS = (
    queries.quality_verdicts,
    queries.quality_scores,
    queries.secret_spans,
    queries.licence_labels,
    queries.exact_duplicates,
    queries.near_duplicates,
    queries.token_counts,
    queries.source_mix,
    queries.packed_pieces,
    queries.document_shards,
)

if __name__ == "__main__":
    main(jobs={job.__name__: job for job in JOBS})
