WITH usable AS (
    SELECT row_number() OVER () AS row_id, hvfhs_license_num, pickup_datetime, pulocationid, dolocationid,
           base_passenger_fare
    FROM trips
    WHERE pickup_datetime IS NOT NULL AND pulocationid IS NOT NULL AND dolocationid IS NOT NULL
      AND isfinite(base_passenger_fare) AND base_passenger_fare > 0
)
SELECT own.* EXCLUDE (row_id, hvfhs_license_num), rival.pickup_datetime AS rival_pickup,
       rival.base_passenger_fare AS rival_fare, own.base_passenger_fare - rival.base_passenger_fare AS fare_gap
FROM (FROM usable WHERE hvfhs_license_num = 'HV0005') own
LEFT JOIN (FROM usable WHERE hvfhs_license_num = 'HV0003') rival
    ON rival.pulocationid = own.pulocationid AND rival.dolocationid = own.dolocationid
   AND rival.pickup_datetime BETWEEN own.pickup_datetime - INTERVAL 168 HOURS AND own.pickup_datetime
QUALIFY row_number() OVER (PARTITION BY own.row_id ORDER BY rival.pickup_datetime DESC, rival.base_passenger_fare) = 1
