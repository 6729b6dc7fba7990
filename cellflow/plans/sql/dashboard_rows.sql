-- The dashboard record per CDR and tower row, handset ID blanked, coordinates as text.
SELECT c.partition_id, c.sequence_number, c.towerId, c.eventDate, t.Name AS towername, t.Address AS toweraddress,
       t.City AS towercity, CAST(t.Longitude AS VARCHAR) AS towerlongitude, CAST(t.Latitude AS VARCHAR) AS towerlatitude,
       '' AS imei, c.fromNumber, c.toNumber, c.billingType, c.duration, c.bytes, c.protocol, c.port, c.uri, c.cost
FROM decoded c LEFT JOIN towers t ON c.towerId = t.towerId
