"""DataFrame-to-DataFrame operators of the pipeline. Each works on batch and,
where it holds no cross-row state, on streaming input alike."""
