"""Multi-stage pipelines: the layered warehouse build, late corrections and the summary report."""
