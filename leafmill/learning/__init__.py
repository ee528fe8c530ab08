"""Models trained on the tables: vector partitioning, product quantisation, word vectors and file type detection."""
