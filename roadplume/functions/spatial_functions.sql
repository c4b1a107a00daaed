-- Planar geometry for SQL users. A point is [x, y], a line is an array of points and a polygon is an array
-- of closed rings, shell first. A multipolygon is an array of polygons; the tests on points, lines and cells take
-- any rings by the odd-even rule, so flatten(parts) fits them. Placeholders in braces are filled in by sql.py.

CREATE OR REPLACE TEMPORARY FUNCTION geo_point(x DOUBLE, y DOUBLE) RETURNS {point}
RETURN if(x IS NULL OR y IS NULL, NULL, array(x, y));

CREATE OR REPLACE TEMPORARY FUNCTION geo_point_from_wkt(wkt STRING) RETURNS {point}
RETURN if(wkt RLIKE {point_pattern}, CAST(regexp_extract_all(wkt, {number}, 0) AS {point}), NULL);

CREATE OR REPLACE TEMPORARY FUNCTION geo_line_from_wkt(wkt STRING) RETURNS {line}
RETURN if(
    wkt RLIKE {line_pattern},
    CAST(transform(split(wkt, ','), piece -> regexp_extract_all(piece, {number}, 0)) AS {line}),
    NULL);

CREATE OR REPLACE TEMPORARY FUNCTION geo_polygon(rings {polygon}) RETURNS {polygon}
RETURN if(forall(rings, ring -> size(ring) >= 4 AND ring[0] = element_at(ring, -1)), rings, NULL);

CREATE OR REPLACE TEMPORARY FUNCTION geo_polygon_from_wkt(wkt STRING) RETURNS {polygon}
RETURN geo_polygon(if(
    wkt RLIKE {polygon_pattern},
    CAST(transform(split(wkt, r'\)\s*,'), ring ->
        transform(split(ring, ','), piece -> regexp_extract_all(piece, {number}, 0))) AS {polygon}),
    NULL));

CREATE OR REPLACE TEMPORARY FUNCTION geo_multipolygon(parts {multipolygon}) RETURNS {multipolygon}
RETURN if(forall(flatten(parts), ring -> size(ring) >= 4 AND ring[0] = element_at(ring, -1)), parts, NULL);

-- A POLYGON is read as a multipolygon of one part.
CREATE OR REPLACE TEMPORARY FUNCTION geo_multipolygon_from_wkt(wkt STRING) RETURNS {multipolygon}
RETURN geo_multipolygon(if(
    wkt RLIKE {area_pattern},
    CAST(transform(split(wkt, r'\)\s*\)\s*,'), part -> transform(split(part, r'\)\s*,'), ring ->
        transform(split(ring, ','), piece -> regexp_extract_all(piece, {number}, 0)))) AS {multipolygon}),
    NULL));

CREATE OR REPLACE TEMPORARY FUNCTION geo_pair_up(numbers ARRAY<DOUBLE>) RETURNS {line}
RETURN if(
    size(numbers) > 0 AND size(numbers) % 2 = 0 AND forall(numbers, number -> number IS NOT NULL),
    transform(sequence(1, size(numbers), 2), place -> slice(numbers, place, 2)),
    NULL);

-- The points of 'x1,y1,x2,y2,...'.
CREATE OR REPLACE TEMPORARY FUNCTION geo_points_from_text(coords STRING, separator STRING) RETURNS {line}
RETURN geo_pair_up(transform(split(coords, concat(r'\Q', separator, r'\E')), piece ->
    if(trim(piece) RLIKE concat(r'\A', {number}, r'\z'), CAST(piece AS DOUBLE), NULL)));

CREATE OR REPLACE TEMPORARY FUNCTION geo_line(points {line}) RETURNS {line}
RETURN if(size(points) >= 2 AND forall(points, p -> size(p) = 2 AND p[0] + p[1] IS NOT NULL), points, NULL);

CREATE OR REPLACE TEMPORARY FUNCTION geo_line_from_geojson(geojson STRING) RETURNS {line}
RETURN geo_line(if(
    get_json_object(geojson, '$.type') = 'LineString',
    from_json(geojson, 'coordinates {line}').coordinates,
    NULL));

CREATE OR REPLACE TEMPORARY FUNCTION geo_point_wkt(p {point}) RETURNS STRING
RETURN regexp_replace(concat('POINT (', array_join(p, ' '), ')'), r'\.0\b', '');

CREATE OR REPLACE TEMPORARY FUNCTION geo_line_wkt(line {line}) RETURNS STRING
RETURN regexp_replace(
    concat('LINESTRING (', array_join(transform(line, p -> array_join(p, ' ')), ', '), ')'), r'\.0\b', '');

CREATE OR REPLACE TEMPORARY FUNCTION geo_polygon_wkt(rings {polygon}) RETURNS STRING
RETURN regexp_replace(
    concat('POLYGON ((', array_join(transform(rings, ring ->
        array_join(transform(ring, p -> array_join(p, ' ')), ', ')), '), ('), '))'), r'\.0\b', '');

CREATE OR REPLACE TEMPORARY FUNCTION geo_multipolygon_wkt(parts {multipolygon}) RETURNS STRING
RETURN regexp_replace(
    concat('MULTIPOLYGON (((', array_join(transform(parts, rings -> array_join(transform(rings, ring ->
        array_join(transform(ring, p -> array_join(p, ' ')), ', ')), '), (')), ')), (('), ')))'), r'\.0\b', '');

CREATE OR REPLACE TEMPORARY FUNCTION geo_length(line {line}) RETURNS DOUBLE
RETURN aggregate(
    zip_with(slice(line, 1, size(line) - 1), slice(line, 2, size(line)), (a, b) -> hypot(b[0] - a[0], b[1] - a[1])),
    0D, (so_far, step) -> so_far + step);

-- The area of the shells minus that of the holes.
CREATE OR REPLACE TEMPORARY FUNCTION geo_multipolygon_area(parts {multipolygon}) RETURNS DOUBLE
RETURN aggregate(
    flatten(transform(parts, rings -> transform(rings, (ring, place) -> if(place = 0, 0.5D, -0.5D) * abs(aggregate(
        zip_with(slice(ring, 1, size(ring) - 1), slice(ring, 2, size(ring)), (a, b) ->
            (b[0] - a[0]) * (ring[0][1] - a[1]) - (b[1] - a[1]) * (ring[0][0] - a[0])),
        0D, (so_far, step) -> so_far + step))))),
    0D, (so_far, step) -> so_far + step);

CREATE OR REPLACE TEMPORARY FUNCTION geo_area(rings {polygon}) RETURNS DOUBLE
RETURN geo_multipolygon_area(array(rings));

-- The surroundings of a bent line are a union of discs, drawn as in operators.buffers. First come their centres, in
-- steps of a lattice.
CREATE OR REPLACE TEMPORARY FUNCTION geo_disc_centres(line {line}, step DOUBLE) RETURNS {centres}
RETURN array_distinct(flatten(zip_with(slice(line, 1, size(line) - 1), slice(line, 2, size(line)), (a, b) ->
    flatten(transform(array(1 + floor(hypot(b[0] - a[0], b[1] - a[1]) / step / {disc_spacing})), gaps ->
        transform(sequence(0, gaps), i -> named_struct(
            'x', floor((a[0] + (b[0] - a[0]) * i / gaps) / step + 0.5D),
            'y', floor((a[1] + (b[1] - a[1]) * i / gaps) / step + 0.5D))))))));

-- Then the arcs that no other disc covers. Each ends where it enters the disc `enters`, having left `leaves`.
CREATE OR REPLACE TEMPORARY FUNCTION geo_free_arcs(discs {centres}) RETURNS {arcs}
RETURN flatten(transform(discs, d -> transform(
    array(sort_array(transform(
        transform(
            filter(discs, o -> pow(o.x - d.x, 2) + pow(o.y - d.y, 2) < pow(2 * {disc_radius}D, 2)),
            o -> named_struct(
                'disc', o, 'towards', atan2(o.y - d.y, o.x - d.x),
                'half', if(o = d, 0D, acos(hypot(o.x - d.x, o.y - d.y) / 2 / {disc_radius}D)))),
        o -> named_struct(
            'since', pmod(o.towards - o.half, 2 * pi()),
            'until', named_struct('angle', pmod(o.towards - o.half, 2 * pi()) + 2 * o.half, 'disc', o.disc))))),
    covers -> aggregate(
        covers,
        named_struct(
            'free', named_struct(
                'angle', array_max(covers.until).angle - 2 * pi(), 'disc', array_max(covers.until).disc),
            'arcs', CAST(array() AS {arcs})),
        (walk, cover) -> named_struct(
            'free', greatest(walk.free, cover.until),
            'arcs', if(walk.free.angle >= cover.since, walk.arcs, array_append(walk.arcs, named_struct(
                'disc', d, 'start', walk.free.angle, 'turn', cover.since - walk.free.angle,
                'leaves', xxhash64(walk.free.disc, d), 'enters', xxhash64(d, cover.until.disc))))),
        walk -> walk.arcs))[0]));

-- Last, the arcs are chained into rings. The one that reaches farthest west is the shell.
CREATE OR REPLACE TEMPORARY FUNCTION geo_chain_arcs(arcs {arcs}, radius DOUBLE) RETURNS {polygon}
RETURN transform(
    array(transform(arcs, arc -> int(array_position(arcs.leaves, arc.enters)) - 1)),
    successors -> sort_array(transform(
        transform(
            aggregate(sequence(0, size(arcs) - 1), CAST(array() AS ARRAY<ARRAY<INT>>), (chains, origin) -> if(
                exists(chains, chain -> array_contains(chain, origin)),
                chains,
                array_append(chains, aggregate(successors, array(origin), (chain, unused) -> if(
                    successors[element_at(chain, -1)] = origin,
                    chain,
                    array_append(chain, successors[element_at(chain, -1)])))))),
            chain -> flatten(transform(transform(chain, place -> arcs[place]), arc -> transform(
                transform(sequence(0, ceil(arc.turn / {arc_step}D) - 1), side ->
                    arc.start + arc.turn * side / ceil(arc.turn / {arc_step}D)),
                angle -> array(
                    (arc.disc.x / {disc_radius}D + cos(angle)) * radius,
                    (arc.disc.y / {disc_radius}D + sin(angle)) * radius))))),
        corners -> named_struct('west', array_min(corners), 'ring', array_append(corners, corners[0])))).ring)[0];

-- The buffer of any line. A straight one gets half circles of equal sides; a bent one is true to 1% of the radius.
CREATE OR REPLACE TEMPORARY FUNCTION geo_buffer(line {line}, radius DOUBLE) RETURNS {polygon}
RETURN if(
    size(line) = 2 AND radius IS NOT NULL,
    transform(
        array(flatten(transform(reverse(line), (tip, turns) -> transform(
            transform(sequence(0, {cap_sides} - int(line[0] = line[1])), corner ->
                atan2(line[1][1] - line[0][1], line[1][0] - line[0][0]) + pi() * (turns - 0.5D + corner / {cap_sides})),
            angle -> array(tip[0] + radius * cos(angle), tip[1] + radius * sin(angle)))))),
        ring -> concat(ring, slice(ring, 1, 1))),
    geo_chain_arcs(
        geo_free_arcs(geo_disc_centres(if(size(line) > 2 AND radius > 0, line, NULL), radius / {disc_radius}D)),
        radius));

CREATE OR REPLACE TEMPORARY FUNCTION geo_bounds(points {line})
RETURNS STRUCT<west DOUBLE, south DOUBLE, east DOUBLE, north DOUBLE>
RETURN named_struct(
    'west', array_min(points)[0], 'south', array_min(transform(points, p -> p[1])),
    'east', array_max(points)[0], 'north', array_max(transform(points, p -> p[1])));

CREATE OR REPLACE TEMPORARY FUNCTION geo_distance(line {line}, p {point}) RETURNS DOUBLE
RETURN array_min(zip_with(slice(line, 1, size(line) - 1), slice(line, 2, size(line)), (a, b) -> CASE
    WHEN (p[0] - a[0]) * (b[0] - a[0]) + (p[1] - a[1]) * (b[1] - a[1]) <= 0 THEN hypot(p[0] - a[0], p[1] - a[1])
    WHEN (p[0] - b[0]) * (b[0] - a[0]) + (p[1] - b[1]) * (b[1] - a[1]) >= 0 THEN hypot(p[0] - b[0], p[1] - b[1])
    ELSE try_divide(
        abs((b[0] - a[0]) * (p[1] - a[1]) - (b[1] - a[1]) * (p[0] - a[0])), hypot(b[0] - a[0], b[1] - a[1]))
END));

-- The segments of some lines that reach a point's height, with their ends a and b relative to the point. Single
-- sides at another height are set aside first, which costs far less than walking them.
CREATE OR REPLACE TEMPORARY FUNCTION geo_segments_level_with(lines {polygon}, p {point})
RETURNS ARRAY<STRUCT<ax DOUBLE, ay DOUBLE, bx DOUBLE, by DOUBLE>>
RETURN if(p IS NULL, NULL, flatten(transform(
    filter(lines, line -> if(size(line) = 2, (line[0][1] - p[1]) * (line[1][1] - p[1]) > 0, false) IS NOT TRUE),
    line -> transform(
        filter(sequence(1, size(line) - 1), i -> (line[i - 1][1] - p[1]) * (line[i][1] - p[1]) <= 0),
        i -> named_struct(
            'ax', line[i - 1][0] - p[0], 'ay', line[i - 1][1] - p[1],
            'bx', line[i][0] - p[0], 'by', line[i][1] - p[1])))));

-- Where a point lies: 1 inside a polygon, 0 on its border, -1 outside.
CREATE OR REPLACE TEMPORARY FUNCTION geo_locate(rings {polygon}, p {point}) RETURNS INT
RETURN aggregate(geo_segments_level_with(rings, p), -1, (place, s) -> CASE
    WHEN s.ax * s.by = s.ay * s.bx AND s.ax * s.bx <= 0 THEN 0
    WHEN (s.ay > 0) != (s.by > 0) AND (s.ax * s.by > s.ay * s.bx) = (s.by > 0) THEN -place
    ELSE place
END);

CREATE OR REPLACE TEMPORARY FUNCTION geo_contains(rings {polygon}, p {point}) RETURNS BOOLEAN
RETURN geo_locate(rings, p) > 0;

CREATE OR REPLACE TEMPORARY FUNCTION geo_intersects(rings {polygon}, p {point}) RETURNS BOOLEAN
RETURN geo_locate(rings, p) >= 0;

CREATE OR REPLACE TEMPORARY FUNCTION geo_multipolygon_contains(parts {multipolygon}, p {point}) RETURNS BOOLEAN
RETURN geo_contains(flatten(parts), p);

CREATE OR REPLACE TEMPORARY FUNCTION geo_multipolygon_intersects(parts {multipolygon}, p {point}) RETURNS BOOLEAN
RETURN geo_intersects(flatten(parts), p);

-- The sides of some lines or rings, each as a line of two points. The tests below take them in place of the rings.
CREATE OR REPLACE TEMPORARY FUNCTION geo_sides(lines {polygon}) RETURNS {polygon}
RETURN flatten(transform(lines, line -> transform(sequence(1, size(line) - 1), i -> slice(line, i, 2))));

CREATE OR REPLACE TEMPORARY FUNCTION geo_sides_meet(these {polygon}, those {polygon}) RETURNS BOOLEAN
RETURN size(those) > 0 AND exists(these, s -> exists(those, t ->
    least(s[0][0], s[1][0]) <= greatest(t[0][0], t[1][0]) AND least(t[0][0], t[1][0]) <= greatest(s[0][0], s[1][0])
    AND least(s[0][1], s[1][1]) <= greatest(t[0][1], t[1][1]) AND least(t[0][1], t[1][1]) <= greatest(s[0][1], s[1][1])
    AND forall(array(concat(s, t), concat(t, s)), c -> aggregate(slice(c, 3, 2), 1D, (product, p) -> product
        * signum((c[1][0] - c[0][0]) * (p[1] - c[0][1]) - (c[1][1] - c[0][1]) * (p[0] - c[0][0]))) <= 0)));

-- Whether any point of a line is inside the rings or on one.
CREATE OR REPLACE TEMPORARY FUNCTION geo_line_meets_area(line {line}, rings {polygon}) RETURNS BOOLEAN
RETURN geo_intersects(rings, line[0]) OR geo_sides_meet(geo_sides(array(line)), geo_sides(rings));

CREATE OR REPLACE TEMPORARY FUNCTION geo_intersection(rings {polygon}, p {point}) RETURNS {point}
RETURN if(geo_intersects(rings, p), p, NULL);

-- A line intersects the points on it, and contains those that are not the end of an open line.
CREATE OR REPLACE TEMPORARY FUNCTION geo_line_intersects(line {line}, p {point}) RETURNS BOOLEAN
RETURN geo_locate(array(line), p) = 0;

CREATE OR REPLACE TEMPORARY FUNCTION geo_line_contains(line {line}, p {point}) RETURNS BOOLEAN
RETURN geo_locate(array(line), p) = 0 AND (p = line[0]) = (p = element_at(line, -1));

CREATE OR REPLACE TEMPORARY FUNCTION geo_line_geojson(line {line}) RETURNS STRING
RETURN if(line IS NULL, NULL, to_json(named_struct('type', 'LineString', 'coordinates', line)));

CREATE OR REPLACE TEMPORARY FUNCTION geo_to_metres(line {line}) RETURNS {line}
RETURN transform(line, p ->
    array((p[0] - ({frame.lon0}D)) * {frame.x_scale}D, (p[1] - ({frame.lat0}D)) * {frame.y_scale}D));

CREATE OR REPLACE TEMPORARY FUNCTION geo_point_to_metres(p {point}) RETURNS {point}
RETURN geo_point((p[0] - ({frame.lon0}D)) * {frame.x_scale}D, (p[1] - ({frame.lat0}D)) * {frame.y_scale}D);

CREATE OR REPLACE TEMPORARY FUNCTION geo_multipolygon_to_metres(parts {multipolygon}) RETURNS {multipolygon}
RETURN transform(parts, rings -> transform(rings, ring -> transform(ring, p ->
    array((p[0] - ({frame.lon0}D)) * {frame.x_scale}D, (p[1] - ({frame.lat0}D)) * {frame.y_scale}D))));

CREATE OR REPLACE TEMPORARY FUNCTION geo_to_mercator(line {line}) RETURNS {line}
RETURN transform(line, p -> if(
    abs(p[1]) <= {mercator_limit}D,
    array(radians(p[0]) * {mercator_radius}D, ln(tan(radians(p[1]) / 2 + pi() / 4)) * {mercator_radius}D),
    NULL));

CREATE OR REPLACE TEMPORARY FUNCTION geo_flip(line {line}) RETURNS {line}
RETURN transform(line, p -> reverse(p));

-- Square tiles turn a join of many shapes into an equi-join. This is the tile of a point.
CREATE OR REPLACE TEMPORARY FUNCTION geo_tile(p {point}, width DOUBLE) RETURNS BIGINT
RETURN floor(p[0] / width) * {id_stride}L + floor(p[1] / width);

-- The tiles between the outermost of some sides, row by row. Each has as its `part` the sides that reach its row
-- and do not lie wholly to its west. `on_border` tells whether one of them may pass through the tile.
CREATE OR REPLACE TEMPORARY FUNCTION geo_tile_parts(sides {polygon}, width DOUBLE)
RETURNS ARRAY<STRUCT<tile BIGINT, part {polygon}, on_border BOOLEAN, middle_y DOUBLE>>
RETURN flatten(transform(
    filter(
        transform(
            sequence(
                floor(array_min(transform(flatten(sides), p -> p[1])) / width),
                floor(array_max(transform(flatten(sides), p -> p[1])) / width)),
            y -> named_struct('y', y, 'part', filter(sides, s ->
                floor(least(s[0][1], s[1][1]) / width) <= y AND y <= floor(greatest(s[0][1], s[1][1]) / width)))),
        band -> size(band.part) > 0),
    band -> transform(
        sequence(floor(array_min(flatten(band.part))[0] / width), floor(array_max(flatten(band.part))[0] / width)),
        x -> named_struct(
            'tile', x * {id_stride}L + band.y,
            'part', filter(band.part, s -> greatest(s[0][0], s[1][0]) / width >= x),
            'on_border', exists(band.part, s ->
                least(s[0][0], s[1][0]) / width < x + 1 AND greatest(s[0][0], s[1][0]) / width >= x),
            'middle_y', (band.y + 0.5D) * width))));

-- The tiles that some sides enclose or touch. For a point or a side that starts in a tile, that tile's `part` tests
-- like the whole shape as far as the tile reaches.
CREATE OR REPLACE TEMPORARY FUNCTION geo_tiles(sides {polygon}, width DOUBLE)
RETURNS ARRAY<STRUCT<tile BIGINT, part {polygon}>>
RETURN transform(geo_tile_parts(sides, width), t -> named_struct('tile', t.tile, 'part', t.part));

-- The tiles that hold points of an area. One that `is_inside` altogether needs no test and has no `part`.
CREATE OR REPLACE TEMPORARY FUNCTION geo_area_tiles(rings {polygon}, width DOUBLE)
RETURNS ARRAY<STRUCT<tile BIGINT, is_inside BOOLEAN, part {polygon}>>
RETURN transform(
    filter(geo_tile_parts(geo_sides(rings), width), t ->
        t.on_border OR size(filter(t.part, s -> (s[0][1] > t.middle_y) != (s[1][1] > t.middle_y))) % 2 = 1),
    t -> named_struct('tile', t.tile, 'is_inside', NOT t.on_border, 'part', if(t.on_border, t.part, NULL)));

-- The hexagonal grid at any cell size. Points, rings and the edge are in metres. This is the id of a point's cell.
CREATE OR REPLACE TEMPORARY FUNCTION geo_cell(p {point}, edge DOUBLE) RETURNS BIGINT
RETURN (floor((floor(p[0] / (edge * sqrt(3)) * 2) + floor(p[0] / (edge * sqrt(3)) - p[1] / edge) + 2) / 3)
        + {id_offset}) * {id_stride}L
    + floor((floor(p[0] / (edge * sqrt(3)) + p[1] / edge) - floor(p[0] / (edge * sqrt(3)) - p[1] / edge) + 1) / 3)
    + {id_offset};

CREATE OR REPLACE TEMPORARY FUNCTION geo_cell_centre(cell BIGINT, edge DOUBLE) RETURNS {point}
RETURN geo_point(
    edge * sqrt(3) * (cell DIV {id_stride}L - {id_offset} + (cell % {id_stride}L - {id_offset}) / 2),
    edge * 1.5D * (cell % {id_stride}L - {id_offset}));

-- A cell's ground area in square kilometres.
CREATE OR REPLACE TEMPORARY FUNCTION geo_cell_area(cell BIGINT, edge DOUBLE) RETURNS DOUBLE
RETURN 1.5D * sqrt(3) * pow(edge / 1000, 2)
    * cos(radians(geo_cell_centre(cell, edge)[1] / {frame.y_scale}D + ({frame.lat0}D))) / cos(radians({frame.lat0}D));

-- The cells whose centre some sides enclose: in each row, those between the first and second crossing, and so on.
CREATE OR REPLACE TEMPORARY FUNCTION geo_cells_between(sides {polygon}, edge DOUBLE) RETURNS ARRAY<BIGINT>
RETURN flatten(transform(
    sequence(
        floor(array_min(transform(flatten(sides), p -> p[1])) / (edge * 1.5D)),
        ceil(array_max(transform(flatten(sides), p -> p[1])) / (edge * 1.5D))),
    r -> transform(
        array(sort_array(transform(
            filter(sides, s -> (s[0][1] > edge * 1.5D * r) != (s[1][1] > edge * 1.5D * r)),
            s -> floor((s[0][0] + (edge * 1.5D * r - s[0][1]) / (s[1][1] - s[0][1]) * (s[1][0] - s[0][0]))
                / (edge * sqrt(3)) - r / 2)))),
        crossings -> flatten(transform(crossings, (last_q, place) -> transform(
            if(place % 2 = 1 AND crossings[place - 1] < last_q, sequence(crossings[place - 1] + 1, last_q), array()),
            q -> (q + {id_offset}) * {id_stride}L + r + {id_offset}))))[0]));

CREATE OR REPLACE TEMPORARY FUNCTION geo_cells(rings {polygon}, edge DOUBLE) RETURNS ARRAY<BIGINT>
RETURN sort_array(geo_cells_between(geo_sides(rings), edge));
