"""pitwall: a motor-racing lakehouse built as Spark DataFrame jobs.

Raw extracts and API pages are flattened, cleaned into silver tables, checked,
modelled into a gold star and a warehouse star, summarised for dashboards,
streamed as lap events, and used to train and apply race-outcome classifiers.
Every step is a lazy DataFrame function; reads and writes stay at the edges.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
