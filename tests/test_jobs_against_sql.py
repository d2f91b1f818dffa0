"""Each job's rows equal what its reference SQL computes in DuckDB."""

import pytest

from cobasket.jobs import files, insights, orders, ratings, reports, streams
from cobasket.jobs import reference_sql as sql

from helpers import duck_rows, spark_rows

CASES = [
    (ratings.mine_title_ratings, sql.TITLE_ITEMSETS),
    (ratings.title_rating_rules, sql.TITLE_RULES),
    (ratings.training_itemsets, sql.TRAINING_ITEMSETS),
    (ratings.itemsets_up_to_size, sql.SMALL_ITEMSETS),
    (ratings.liked_title_itemsets, sql.LIKED_ITEMSETS),
    (ratings.itemsets_by_year, sql.YEARLY_ITEMSETS),
    (ratings.mine_capped_catalog, sql.CAPPED_ITEMSETS),
    (ratings.cap_sweep_summary, sql.CAP_SWEEP),
    (ratings.count_viewers, sql.VIEWER_COUNT),
    (ratings.cap_titles, sql.RATINGS_TITLE_CAPPED),
    (ratings.cap_viewers, sql.RATINGS_VIEWER_CAPPED),
    (ratings.title_support, sql.TITLE_SUPPORT),
    (ratings.title_support_per_block, sql.BLOCK_TITLE_SUPPORT),
    (ratings.filter_title_support, sql.FREQUENT_TITLES),
    (ratings.keep_frequent_titles, sql.FREQUENT_TITLE_RATINGS),
    (ratings.build_viewer_baskets, sql.VIEWER_BASKETS),
    (ratings.distinct_viewer_baskets, sql.SHARED_BASKETS),
    (ratings.candidate_pair_support, sql.PAIR_SUPPORT),
    (ratings.match_baskets_to_candidates, sql.BASKET_PAIR_MATCHES),
    (ratings.prune_viewer_baskets, sql.BASKETS_WITH_PAIRS),
    (ratings.write_viewer_baskets, sql.BASKET_LINES),
    (ratings.write_itemset_lines, sql.ITEMSET_LINES),
    (ratings.write_rule_lines, sql.RULE_LINES),
    (ratings.rules_with_title_names, sql.NAMED_RULES),
    (ratings.recommend_titles, sql.RECOMMENDATIONS),
    (ratings.holdout_rule_hits, sql.HOLDOUT_HITS),
    (ratings.resume_mining_after_stop, sql.TITLE_ITEMSETS),
    (ratings.level_summary_report, sql.LEVEL_SUMMARY),
    (orders.order_part_type_itemsets, sql.ORDER_TYPE_ITEMSETS),
    (orders.order_part_type_rules, sql.ORDER_TYPE_RULES),
    (orders.order_brand_itemsets, sql.ORDER_BRAND_ITEMSETS),
    (orders.customer_brand_itemsets, sql.CUSTOMER_BRAND_ITEMSETS),
    (orders.customer_part_itemsets, sql.CUSTOMER_PART_ITEMSETS),
    (files.read_rating_blocks, sql.BLOCK_RATINGS),
    (files.mine_rating_blocks, sql.BLOCK_ITEMSETS),
    (files.mine_rating_blocks_rules, sql.BLOCK_RULES),
    (files.mine_per_block_counts, sql.PER_BLOCK_ITEMSETS),
    (files.mine_per_block_rules, sql.PER_BLOCK_RULES),
    (files.read_raw_ratings, sql.RAW_RATINGS),
    (files.read_holdout_lines, sql.HOLDOUT_LINES),
    (files.check_rating_lines, sql.LINE_PROBLEMS),
    (files.convert_raw_download, sql.RAW_BLOCKS),
    (files.mine_raw_download, sql.RAW_ITEMSETS),
    (files.mine_all_rating_files, sql.ALL_FILES_ITEMSETS),
    (files.rating_files_to_table, sql.ALL_RATING_ROWS),
    (files.read_itemset_files, sql.LEVEL_ITEMSETS),
    (files.previous_run_level_counts, sql.LEVEL_COUNTS),
    (files.generate_level_candidates, sql.LEVEL_CANDIDATES),
    (files.generate_level_candidates_pruned, sql.LEVEL_CANDIDATES_PRUNED),
    (files.level_rules, sql.LEVEL_RULES),
    (files.rule_lines_from_itemset_files, sql.LEVEL_RULE_LINES),
    (files.count_candidate_support, sql.LEVEL_SET_SUPPORT),
    (streams.ingest_rating_blocks_stream, sql.BLOCK_RATINGS),
    (streams.stream_raw_download_ingest, sql.RAW_RATINGS),
    (streams.stream_title_viewer_counts, sql.TITLE_VIEWER_COUNTS),
    (streams.remine_on_new_ratings, sql.TITLE_ITEMSETS),
    (reports.mine_download_per_block, sql.RAW_PER_BLOCK_ITEMSETS),
    (reports.itemsets_by_release_decade, sql.DECADE_ITEMSETS),
    (reports.changes_since_earlier_run, sql.EARLIER_RUN_CHANGES),
    (reports.title_sequences, sql.TITLE_SEQUENCES),
    (reports.similar_titles, sql.SIMILAR_TITLES),
    (reports.latest_ratings, sql.LATEST_RATINGS),
    (reports.pair_support_by_year, sql.YEARLY_PAIR_SUPPORT),
    (reports.rule_lift, sql.RULE_LIFT),
    (reports.split_block_titles, sql.SPLIT_BLOCK_TITLES),
    (insights.compare_download_with_blocks, sql.DOWNLOAD_DIFFERENCES),
    (insights.title_rating_history, sql.RATING_HISTORY),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,reference", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, data_root, folder, job, reference):
    data_dir = f"{data_root}/{folder}"
    assert spark_rows(job(spark, data_dir)) == duck_rows(data_dir, reference)
