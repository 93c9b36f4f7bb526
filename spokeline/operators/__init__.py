"""DataFrame -> DataFrame transforms; row-wise ones work on batch and streaming frames."""
