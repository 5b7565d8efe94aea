"""DataFrame-to-DataFrame steps that the jobs compose with ``DataFrame.transform``."""
