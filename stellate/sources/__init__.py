"""Readers, schemas and sinks."""

from stellate.sources import schemas
from stellate.sources.readers import (read_documents, read_documents_json, read_indexed_csv, read_ndjson, read_retail,
                                      read_retail_csv, read_source, source_path, with_file_order)
from stellate.sources.run_log import RunLog, read_run_log
from stellate.sources.sinks import (LoadAudit, TargetPopulatedError, audit_frame, declare_table, is_complete,
                                    mark_complete, path_exists, table_rows, write_table)

__all__ = [
    "schemas", "RunLog", "read_run_log",
    "read_documents", "read_documents_json", "read_retail_csv", "read_indexed_csv", "read_ndjson", "read_retail", "read_source", "source_path",
    "with_file_order", "LoadAudit", "TargetPopulatedError", "audit_frame", "declare_table", "is_complete",
    "mark_complete", "path_exists", "table_rows", "write_table",
]
