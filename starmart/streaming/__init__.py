"""Incremental maintenance: streamed detail facts and the batch-merged
versioned membership dimension."""
