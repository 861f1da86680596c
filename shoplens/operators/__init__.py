"""DataFrame -> DataFrame building blocks used by the jobs in ``shoplens.plans``."""
