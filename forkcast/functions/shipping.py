"""Sending the Python code of Pandas UDFs with the tasks that run it.

PySpark pickles a function by reference when its module can be imported on
the driver, and executors then import that module. Registering a module for
pickling by value ships the functions themselves, so a job runs even where the
package is not installed on the executors.
"""

import sys

from pyspark import cloudpickle


def ship_with_tasks(module_name: str) -> None:
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
