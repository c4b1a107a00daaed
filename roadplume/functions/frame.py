"""Projections from longitude and latitude to a plane."""

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, log, radians, tan, transform, when

METRES_PER_DEGREE = 111195.0

# Web Mercator (EPSG:3857): sphere radius and maximum supported latitude.
MERCATOR_RADIUS = 6378137.0
MERCATOR_MAX_LATITUDE = 85.06


@dataclass(frozen=True)
class Frame:
    """A local planar coordinate frame, defined by an origin in degrees and the units per degree along each axis.

    All distances, radii and areas are in frame units. A metric frame is suitable for a city or a region:
    its east-west error is about 0.35% at 0.2 degrees north or south of the origin.
    """

    lon0: float
    lat0: float
    x_scale: float
    y_scale: float

    @classmethod
    def around(cls, lon: float, lat: float) -> "Frame":
        """Create a metric frame centred on a position."""
        return cls(
            lon, lat, METRES_PER_DEGREE * math.cos(math.radians(lat)), METRES_PER_DEGREE
        )

    def project(self, lon, lat):
        """Project (lon, lat) to (x, y). Accepts Columns or numbers."""
        if self == DEGREES:
            # Return the columns unchanged so that filters on them can be pushed down to the file scan.
            return lon, lat
        return (lon - self.lon0) * self.x_scale, (lat - self.lat0) * self.y_scale

    def unproject(self, x, y):
        """Convert (x, y) back to (lon, lat). Accepts Columns or numbers."""
        return x / self.x_scale + self.lon0, y / self.y_scale + self.lat0

    def project_line(self, line: Column) -> Column:
        """Project an array of [lon, lat] pairs to [x, y] pairs."""
        return transform(line, lambda point: array(*self.project(point[0], point[1])))


CITY_FRAME = Frame(lon0=20.46, lat0=44.8, x_scale=78901.0, y_scale=METRES_PER_DEGREE)
DEGREES = Frame(lon0=0.0, lat0=0.0, x_scale=1.0, y_scale=1.0)


def web_mercator(lon: Column, lat: Column) -> Column:
    """Return [x, y] in Web Mercator metres, or null near the poles, where the projection is undefined."""
    x = radians(lon) * MERCATOR_RADIUS
    y = log(tan(radians(lat) / 2 + math.pi / 4)) * MERCATOR_RADIUS
    return when(F.abs(lat) <= MERCATOR_MAX_LATITUDE, array(x, y))
