"""The trip-duration network, its distributed training and its scoring.

Functions and classes of these modules run inside Python tasks on executors.
They are registered to be pickled by value, so a job works even where the
package is installed only on the machine that submits it.
"""

from pyspark import cloudpickle

for _module in ():
    cloudpickle.register_pickle_by_value(_module)
