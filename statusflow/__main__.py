"""Run one job from the command line.

    python -m statusflow JOB DATA_DIR [--out FOLDER] [--show N]

``JOB`` is a job name (``python -m statusflow --list`` prints them), ``DATA_DIR``
the folder holding the ``<table>.parquet`` datasets.  With ``--out`` the result is
written there as Parquet (replacing the folder's content); with ``--show`` the
first rows are printed.  Session settings come from ``spark-submit`` or the
environment as usual.
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from statusflow.plans import (
    catalog,
    chances,
    flows,
    gamelogs,
    history,
    ingest,
    injuries,
    news,
    outlook,
    replication,
    retention,
    stats_api,
    watchlist,
)
from statusflow.streaming import alerts

JOBS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "injured_players_latest": injuries.injured_players_latest,
    "latest_injury_reports": injuries.latest_injury_reports,
    "latest_injury_reports_keyed": injuries.latest_injury_reports_keyed,
    "injuries_by_game": injuries.injuries_by_game,
    "injuries_by_game_keyed": injuries.injuries_by_game_keyed,
    "status_counts": injuries.status_counts,
    "status_counts_calendar": injuries.status_counts_calendar,
    "status_counts_keyed": injuries.status_counts_keyed,
    "top_injury_reasons": injuries.top_injury_reasons,
    "facet_options": injuries.facet_options,
    "injury_list_labels": injuries.injury_list_labels,
    "status_counts_history": injuries.status_counts_history,
    "status_changes_all_players": injuries.status_changes_all_players,
    "injured_players_daily": injuries.injured_players_daily,
    "injury_run_inventory": injuries.injury_run_inventory,
    "latest_news": news.latest_news,
    "latest_news_keyed": news.latest_news_keyed,
    "news_list": news.news_list,
    "news_run_inventory": news.news_run_inventory,
    "load_watchlist": watchlist.load_watchlist,
    "watchlist_poll_snapshots": watchlist.watchlist_poll_snapshots,
    "watched_player_states": watchlist.watched_player_states,
    "watchlist_alerts": watchlist.watchlist_alerts,
    "watchlist_alerts_stream": alerts.watchlist_alerts_stream,
    "dimension_scan": catalog.dimension_scan,
    "dimension_preview": catalog.dimension_preview,
    "table_status": catalog.table_status,
    "game_logs_from_responses": stats_api.game_logs_from_responses,
    "player_game_log": stats_api.player_game_log,
    "career_stats": stats_api.career_stats,
    "season_roster": stats_api.season_roster,
    "season_roster_headers": stats_api.season_roster_headers,
    "export_player_game_logs_csv": stats_api.export_player_game_logs_csv,
    "ingest_game_logs": stats_api.ingest_game_logs,
    "apply_game_log_batches": gamelogs.apply_game_log_batches,
    "change_batch_inventory": gamelogs.change_batch_inventory,
    "merge_game_log_batches_incremental": gamelogs.merge_game_log_batches_incremental,
    "injury_report_rows": ingest.injury_report_rows,
    "publish_injury_events": ingest.publish_injury_events,
    "injury_event_rejects": ingest.injury_event_rejects,
    "land_injury_events": ingest.land_injury_events,
    "ingest_injury_reports": ingest.ingest_injury_reports,
    "feed_items": ingest.feed_items_table,
    "ingest_news": ingest.ingest_news,
    "land_news_events": ingest.land_news_events,
    "news_event_rejects": ingest.news_event_rejects,
    "injury_spells": history.injury_spells,
    "played_by_status": history.played_by_status,
    "player_season_totals": gamelogs.player_season_totals,
    "mirror_game_logs": flows.mirror_game_logs,
    "refresh_injuries_from_messages": flows.refresh_injuries_from_messages,
    "refresh_news_board": flows.refresh_news_board,
    "unlanded_report_lines": flows.unlanded_report_lines,
    "replicate_landing_zone": replication.replicate_landing_zone,
    "apply_retention": retention.apply_retention,
    "game_outlook": outlook.game_outlook,
    "play_chance": chances.play_chance,
    "results_without_player": gamelogs.results_without_player,
    "watchlist_name_matches": watchlist.watchlist_name_matches,
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="statusflow", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name")
    parser.add_argument("data_dir", nargs="?", help="folder of <table>.parquet datasets")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=0, help="print this many rows")
    parser.add_argument("--list", action="store_true", help="list the job names")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(sorted(JOBS)))
        return 0
    if args.job not in JOBS or not args.data_dir:
        parser.error("give a job name (see --list) and a data folder")
    spark = SparkSession.builder.appName(f"statusflow-{args.job}").getOrCreate()
    result = JOBS[args.job](spark, args.data_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    if args.show:
        result.show(args.show, truncate=False)
    if not args.out and not args.show:
        result.write.format("noop").mode("overwrite").save()
    return 0


if __name__ == "__main__":
    sys.exit(main())
