"""Structured Streaming forms of the jobs: file-folder sources,
checkpointed runs that resume after a stop, and stateful operators."""
