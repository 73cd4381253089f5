"""Jobs: complete computations over the input tables, each taking (spark, base_dir)."""
