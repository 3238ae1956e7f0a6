"""Sources: staged tables, raw JSON files and the strict JSON loaders."""
