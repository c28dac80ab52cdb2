"""sunfleet: Spark analytics for fleets of solar plants.

Raw monitoring pages and pushed JSON messages become one typed readings
table; readings are resampled, joined to weather and expected power,
labelled by performance, summarised, modelled and streamed.  Every job is
a composition of DataFrame operations that Spark plans and distributes.
"""

__all__ = ["schemas", "session"]
