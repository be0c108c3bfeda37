"""Traffic analysis operators, implemented as DataFrame transformations.

A ``passages`` argument is the camera log, either raw or already typed. Terminology used
throughout:

* A **passage** is one camera read. It is **usable** if it has a device and a parseable timestamp.
* A **sighting** is a usable passage with a valid plate.
* A **hop** pairs a sighting with the plate's previous sighting in ingestion order.
* A plate's **track** is its distinct ``(pass_time, device_id)`` **points**, sorted by that key.
* A **leg** is two consecutive points at different devices within one trip.
* A **bucket** is a combination of device, direction and minute.

No operator uses a broadcast hint. Spark broadcasts a device table if it is small enough and
otherwise uses a shuffle join, splitting the skewed partitions of high-traffic devices.
"""
