"""Catalogue of the batch jobs by name, for the command line and the tests."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from pubrecon.plans import publications as pub
from pubrecon.plans import clusters, corresponding, coverage, learning, reports, reviews, sketches
from pubrecon.streaming import reconcile as stream
from pubrecon.streaming import verdicts

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    "ingest_wos_exports": pub.ingest_wos_exports,
    "ingest_dimensions_exports": pub.ingest_dimensions_exports,
    "curate_wos_records": pub.curate_wos_records,
    "supplement_dimensions_records": pub.supplement_dimensions_records,
    "reconcile_publications": pub.reconcile_publications,
    "reconcile_summary": pub.reconcile_summary,
    "manual_review_queue": pub.manual_review_queue,
    "dedup_title_per_source": pub.dedup_title_per_source,
    "dedup_title_keep_nulls": pub.dedup_title_keep_nulls,
    "dedup_title_key_across": pub.dedup_title_key_across,
    "all_authors_affiliated": pub.all_authors_affiliated,
    "all_authors_affiliated_strict": pub.all_authors_affiliated_strict,
    "stage_counts": pub.stage_counts,
    "count_suspicious": pub.count_suspicious,
    "count_inferred": pub.count_inferred,
    "count_unresolved": pub.count_unresolved,
    "union_sources": pub.union_sources_job,
    "exclude_book_reviews": pub.exclude_book_reviews,
    "keep_primary_types": pub.keep_primary_types,
    "keep_secondary_types": pub.keep_secondary_types,
    "flag_corresponding_author": pub.flag_corresponding_author,
    "split_matched_unmatched": pub.split_matched_unmatched,
    "known_wos_dois": pub.known_wos_dois,
    "new_dimensions_records": pub.new_dimensions_records,
    "mark_inferred_corresponding": pub.mark_inferred_corresponding,
    "attach_author_verdict": pub.attach_author_verdict,
    "select_inferred_records": pub.select_inferred_records,
    "normalize_doi": pub.normalize_doi_job,
    "contains_any_terms": pub.contains_any_terms,
    "location_matches": pub.location_matches_job,
    "split_affiliations": pub.split_affiliations,
    "explode_author_affiliations": pub.explode_author_affiliations,
    "parse_author_affiliations": pub.parse_author_affiliations,
    "title_key": pub.title_key_job,
    "flag_suspicious_titles": pub.flag_suspicious_titles,
    "flag_suspicious_ignore_case": pub.flag_suspicious_ignore_case,
    "conform_primary_columns": pub.conform_primary_columns,
    "conform_secondary_columns": pub.conform_secondary_columns,
    "tag_source_database": pub.tag_source_database,
    "clean_null_tokens": pub.clean_null_tokens_counts,
    "optional_source_reconcile": pub.optional_source_reconcile,
    "publisher_output_by_year": reports.publisher_output_by_year,
    "publisher_ca_records": reports.publisher_ca_records,
    "open_access_by_ca_status": reports.open_access_by_ca_status,
    "journal_top_k": reports.journal_top_k,
    "source_overlap_by_doi": reports.source_overlap_by_doi,
    "doi_title_conflicts": reports.doi_title_conflicts,
    "shared_papers_across_institutions": reports.shared_papers_across_institutions,
    "dropped_record_audit": reports.dropped_record_audit,
    "early_access_twins": reports.early_access_twins,
    "reexport_changes": reports.reexport_changes,
    "export_file_validation": reports.export_file_validation,
    "email_domain_profile": reports.email_domain_profile,
    "missed_subdomain_candidates": reports.missed_subdomain_candidates,
    "ca_evidence_breakdown": reports.ca_evidence_breakdown,
    "cross_institution_ca_matches": reports.cross_institution_ca_matches,
    "dimensions_ca_column_gap": reports.dimensions_ca_column_gap,
    "partner_lab_only_authors": reports.partner_lab_only_authors,
    "ca_share_by_journal": reports.ca_share_by_journal,
    "year_over_year_output": reports.year_over_year_output,
    "apply_review_verdicts": reviews.apply_review_verdicts,
    "reviewer_agreement": reviews.reviewer_agreement,
    "review_sample": reviews.review_sample,
    "upsert_wos_reexports": pub.upsert_wos_reexports,
    "resume_export_ingest": pub.resume_export_ingest,
    "write_csv_roundtrip": pub.write_csv_roundtrip,
    "write_csv_bom": pub.write_csv_bom,
    "publish_result_files": pub.publish_result_files,
    "stream_export_ingest": stream.stream_export_ingest,
    "stream_reconcile_exports": stream.stream_reconcile_exports,
    "stream_stage_counts": stream.stream_stage_counts,
    "stream_review_verdicts": verdicts.stream_review_verdicts,
    "non_article_classifier": learning.non_article_classifier,
    "ca_institution_predictor": learning.ca_institution_predictor,
    "work_clusters": clusters.work_clusters,
    "near_duplicate_titles": clusters.near_duplicate_titles,
    "merge_work_records": clusters.merge_work_records,
    "combined_changes_since": coverage.combined_changes_since,
    "unsearched_wos_years": coverage.unsearched_wos_years,
    "unknown_ca_candidates": corresponding.unknown_ca_candidates,
    "journal_wos_coverage": coverage.journal_wos_coverage,
    "preprint_article_links": coverage.preprint_article_links,
    "final_corresponding_authors": corresponding.final_corresponding_authors,
    "backtest_inferred_authors": corresponding.backtest_inferred_authors,
    "complete_journal_fields": coverage.complete_journal_fields,
    "non_article_phrases": reviews.non_article_phrases,
    "approx_distinct_dois": sketches.approx_distinct_dois,
    "approx_top_journals": sketches.approx_top_journals,
}
