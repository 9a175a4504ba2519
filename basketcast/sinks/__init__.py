"""Writers: append-only table folders, prediction and segment sinks, versioned rewrites."""
