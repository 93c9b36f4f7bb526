from spokeline.cli import main

main()
