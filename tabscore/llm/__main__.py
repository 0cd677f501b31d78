"""Command-line interface for the corpus reports: ``python -m tabscore.llm JOB DATA_DIR [options]``."""

from tabscore.cli import main
from tabscore.llm import jobs

REPORTS = [
    jobs.source_mix,
    jobs.secret_findings,
    jobs.chat_round_trip,
    jobs.benchmark_overlap,
    jobs.repetition_verdicts,
    jobs.quality_scores,
    jobs.repeated_passages,
    jobs.language_scores,
    jobs.near_copies,
    jobs.personal_data_findings,
    jobs.token_round_trip,
    jobs.tokenizer_agreement,
    jobs.benchmark_search,
]

if __name__ == "__main__":
    main(jobs={job.__name__: job for job in REPORTS})
