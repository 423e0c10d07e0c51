"""Key/value analytics on Spark: map-reduce jobs, typed-bytes files and file trees as tables."""

from kvflow.functions.numbers import exact_sum
from kvflow.functions.types import normalize_types
from kvflow.operators.as_of import as_of_join
from kvflow.operators.comparing import Comparison, compare_outputs
from kvflow.operators.copying import copy_files, copy_requests, copy_tree
from kvflow.operators.counters import Counters, increment_counter
from kvflow.operators.dynamic_values import export_typed_pairs
from kvflow.operators.folding import Fold, KeyState, fold_table
from kvflow.operators.jobs import JobResult, map_reduce, run_job
from kvflow.operators.mirroring import apply_plan, compare_trees
from kvflow.operators.pairs import (
    aggregate_pairs,
    group_pairs,
    partition_pairs,
    to_pairs,
    union_pairs,
)
from kvflow.operators.path_queries import as_variants, find_by_path
from kvflow.operators.renaming import rename_paths, resume_renames
from kvflow.operators.resampling import bootstrap_means
from kvflow.operators.sorting import sort_pairs
from kvflow.operators.steps import map_pairs, reduce_pairs, try_map_pairs
from kvflow.operators.verifying import repair_copy, verify_copy
from kvflow.session import build_session
from kvflow.sources.csv_sink import write_csv_file
from kvflow.sources.data_source import register_data_source
from kvflow.sources.key_summaries import SummarizedPairs, summarize_files
from kvflow.sources.listing import list_files, list_tree, stat_paths
from kvflow.sources.sequence_audit import audit_files, read_sound_pairs
from kvflow.sources.sequence_scan import read_pairs
from kvflow.sources.sequence_sink import export_pairs, write_pairs
from kvflow.sources.sorted_files import SortedPairs, write_indexed_pairs
from kvflow.sources.tables import read_table, write_table
from kvflow.sources.whole_files import read_files, read_texts, write_files

__all__ = [
    "Comparison",
    "Counters",
    "Fold",
    "JobResult",
    "KeyState",
    "SortedPairs",
    "SummarizedPairs",
    "aggregate_pairs",
    "apply_plan",
    "as_of_join",
    "as_variants",
    "audit_files",
    "bootstrap_means",
    "build_session",
    "compare_outputs",
    "compare_trees",
    "copy_files",
    "copy_requests",
    "copy_tree",
    "exact_sum",
    "export_pairs",
    "export_typed_pairs",
    "find_by_path",
    "fold_table",
    "group_pairs",
    "increment_counter",
    "list_files",
    "list_tree",
    "map_pairs",
    "map_reduce",
    "normalize_types",
    "partition_pairs",
    "read_files",
    "read_pairs",
    "read_sound_pairs",
    "read_table",
    "read_texts",
    "reduce_pairs",
    "register_data_source",
    "rename_paths",
    "repair_copy",
    "resume_renames",
    "run_job",
    "sort_pairs",
    "stat_paths",
    "summarize_files",
    "to_pairs",
    "try_map_pairs",
    "union_pairs",
    "verify_copy",
    "write_csv_file",
    "write_files",
    "write_indexed_pairs",
    "write_pairs",
    "write_table",
]
