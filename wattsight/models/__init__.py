"""MLlib pipelines: consumption regressor, failure classifier, their splits,
weights, persistence and evaluation."""


# Memory for a forest's split statistics per task (``maxMemoryInMB``).  It decides how
# many tree nodes are split together and thereby the trees, so it is one fixed value:
# the same data and seed give the same model on any cluster.
FOREST_MEMORY_MB = 128
