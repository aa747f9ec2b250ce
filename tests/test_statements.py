"""Each query against its DuckDB statement over the sample tables.

The statements are independent descriptions of what each query returns,
written in DuckDB's SQL over the same tables. Both run on the smallest sample
and on the sample with nulls, repeated rows and repeated keys, and must give
the same multiset of rows and the same column names.
"""

import os

import pytest

from edgeweave.queries import graphs, integration, profiles, scans, streams, updates
from tests.conftest import duck_views
from tests.helpers import bag

CASES = [
    (integration.integrate, integration.INTEGRATE_SQL),
    (integration.integrate_first_n, integration.INTEGRATE_FIRST_N_SQL),
    (integration.integrate_with_audit, integration.INTEGRATE_WITH_AUDIT_SQL),
    (integration.integrate_user_stage, integration.USER_STAGE_SQL),
    (integration.stage_then_integrate, integration.INTEGRATE_SQL),
    (integration.stage_inputs, integration.STAGE_INPUTS_SQL),
    (integration.enrich_edges, integration.INTEGRATE_SQL),
    (integration.output_audit, integration.OUTPUT_AUDIT_SQL),
    (integration.gene_documents, integration.GENE_DOCUMENTS_SQL),
    (integration.cache_reuse, integration.CACHE_REUSE_SQL),
    (integration.cap_output_files, integration.INTEGRATE_SQL),
    (integration.user_stage, integration.USER_STAGE_SQL),
    (integration.jsonl_sink, integration.INTEGRATE_SQL),
    (integration.cast_double, integration.CAST_DOUBLE_SQL),
    (integration.tag_source_lines, integration.TAG_SOURCE_SQL),
    (integration.largest_documents, integration.LARGEST_DOCUMENTS_SQL),
    (integration.gene_partner_lists, integration.GENE_PARTNER_LISTS_SQL),
    (scans.tsv_scan, scans.TSV_SCAN_SQL),
    (scans.edge_scan, scans.EDGE_SCAN_SQL),
    (scans.catalog_scan, scans.CATALOG_SCAN_SQL),
    (scans.compressed_scan, scans.COMPRESSED_SCAN_SQL),
    (scans.manifest_scan, scans.MANIFEST_SCAN_SQL),
    (scans.manifest_files, scans.MANIFEST_FILES_SQL),
    (scans.first_n_files, scans.FIRST_N_FILES_SQL),
    (scans.validate_catalog, scans.VALIDATE_CATALOG_SQL),
    (scans.validate_headers, scans.VALIDATE_HEADERS_SQL),
    (scans.quarantine_bad_lines, scans.QUARANTINE_BAD_LINES_SQL),
    (scans.folder_reconciliation, scans.FOLDER_RECONCILIATION_SQL),
    (scans.duplicate_lines, scans.DUPLICATE_LINES_SQL),
    (scans.weight_formats, scans.WEIGHT_FORMATS_SQL),
    (scans.gene_id_variants, scans.GENE_ID_VARIANTS_SQL),
    (profiles.self_loops, profiles.SELF_LOOPS_SQL),
    (profiles.reversed_pairs, profiles.REVERSED_PAIRS_SQL),
    (profiles.network_profile, profiles.NETWORK_PROFILE_SQL),
    (profiles.group_summary, profiles.GROUP_SUMMARY_SQL),
    (profiles.source_summary, profiles.SOURCE_SUMMARY_SQL),
    (profiles.publication_index, profiles.PUBLICATION_INDEX_SQL),
    (profiles.network_size_ranking, profiles.NETWORK_SIZE_RANKING_SQL),
    (profiles.network_weight_histogram, profiles.NETWORK_WEIGHT_HISTOGRAM_SQL),
    (graphs.gene_degree, graphs.GENE_DEGREE_SQL),
    (graphs.top_hub_genes, graphs.TOP_HUB_GENES_SQL),
    (graphs.combined_network, graphs.COMBINED_NETWORK_SQL),
    (graphs.group_combined_network, graphs.GROUP_COMBINED_NETWORK_SQL),
    (graphs.degree_distribution, graphs.DEGREE_DISTRIBUTION_SQL),
    (graphs.pair_support, graphs.PAIR_SUPPORT_SQL),
    (graphs.network_overlap, graphs.NETWORK_OVERLAP_SQL),
    (graphs.gene_group_edges, graphs.GENE_GROUP_EDGES_SQL),
    (graphs.undirected_edges, graphs.UNDIRECTED_EDGES_SQL),
    (graphs.two_hop_neighbourhood, graphs.TWO_HOP_NEIGHBOURHOOD_SQL),
    (graphs.triangles_per_gene, graphs.TRIANGLES_PER_GENE_SQL),
    (updates.refresh_catalog, updates.REFRESH_CATALOG_SQL),
    (updates.catalog_changes, updates.CATALOG_CHANGES_SQL),
    (updates.refresh_enriched_output, updates.REFRESH_ENRICHED_OUTPUT_SQL),
    (updates.resume_integration, updates.RESUME_INTEGRATION_SQL),
    (updates.incremental_by_arrival, updates.INCREMENTAL_BY_ARRIVAL_SQL),
    (graphs.network_backbone, graphs.NETWORK_BACKBONE_SQL),
    (updates.run_reports, updates.RUN_REPORTS_SQL),
    (streams.stream_ingest_edges, integration.INTEGRATE_SQL),
    (streams.stream_quarantine, scans.QUARANTINE_BAD_LINES_SQL),
    (streams.stream_network_counts, streams.STREAM_NETWORK_COUNTS_SQL),
    (streams.stream_arrival_windows, streams.STREAM_ARRIVAL_WINDOWS_SQL),
    (streams.stream_catalog_updates, updates.REFRESH_CATALOG_SQL),
]

FOLDERS = ["sf0.001", "odd"]


def _id(case):
    return case[0].__name__


@pytest.fixture(scope="module", params=FOLDERS)
def sample(request, data_dir):
    folder = os.path.join(data_dir, request.param)
    if not os.path.isdir(folder):
        pytest.skip(f"no {request.param} sample")
    return folder, duck_views(folder)


@pytest.mark.parametrize("case", CASES, ids=_id)
def test_query_matches_statement(spark, sample, case):
    query, sql = case
    folder, con = sample
    df = query(spark, folder)
    expected = con.execute(sql).fetchall()
    assert df.columns == [d[0] for d in con.description]
    got = bag(tuple(r) for r in df.collect())
    want = bag(expected)
    assert got == want, (list((got - want).items())[:3], list((want - got).items())[:3])
