"""Semi-supervised labelling on Spark: self-training and co-training as DataFrame jobs."""
