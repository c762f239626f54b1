"""Column functions: callsign cleaning, airline labels, bands, times and report decoding."""

from flightfold.functions.callsign import airline_code, airline_name, clean_callsign, is_known_code
from flightfold.functions.labels import carrier_class, speed_band
from flightfold.functions.times import epoch_to_timestamp, hour_start, utc_date

__all__ = [
    "airline_code", "airline_name", "clean_callsign", "is_known_code", "carrier_class",
    "speed_band", "epoch_to_timestamp", "hour_start", "utc_date",
]
